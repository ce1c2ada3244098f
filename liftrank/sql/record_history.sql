-- Entries that exceed every measure of their group on earlier dates, found by a running maximum over all entries.
WITH c AS (
  SELECT DISTINCT e.row_id, e.Name, e.Sex, e.Equipment, e.Date, w.weight_class,
    e.Best3SquatKg, e.Best3BenchKg, e.Best3DeadliftKg, e.TotalKg
  FROM meet_entries e JOIN entry_weight_classes w USING (row_id) WHERE w.weight_class IS NOT NULL
), l AS (
  SELECT 'squat' AS lift, Best3SquatKg AS kg, * FROM c WHERE Best3SquatKg > 0
  UNION ALL SELECT 'bench', Best3BenchKg, * FROM c WHERE Best3BenchKg > 0
  UNION ALL SELECT 'deadlift', Best3DeadliftKg, * FROM c WHERE Best3DeadliftKg > 0
  UNION ALL SELECT 'total', TotalKg, * FROM c WHERE TotalKg > 0
), r AS (
  SELECT *, max(kg) OVER (PARTITION BY lift, Sex, weight_class, Equipment ORDER BY Date
      RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS previous_kg,
    row_number() OVER (PARTITION BY lift, Sex, weight_class, Equipment, Date ORDER BY kg DESC, row_id) AS place
  FROM l
)
SELECT lift, Sex AS sex, weight_class, Equipment AS equipment, Date AS date, Name, row_id, kg, previous_kg
FROM r WHERE place = 1 AND (previous_kg IS NULL OR kg > previous_kg)
