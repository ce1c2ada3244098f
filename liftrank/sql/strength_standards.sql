-- Lowest value per lift, sex, class and equipment that at least each level's share of the lifters do not exceed.
WITH s AS (
SELECT Sex, 'squat' AS lift, Best3SquatKg AS value, SquatWeightClassKg AS weight_class, SquatEquipment AS equipment FROM bests WHERE Best3SquatKg > 0
UNION ALL SELECT Sex, 'bench', Best3BenchKg, BenchWeightClassKg, BenchEquipment FROM bests WHERE Best3BenchKg > 0
UNION ALL SELECT Sex, 'deadlift', Best3DeadliftKg, DeadliftWeightClassKg, DeadliftEquipment FROM bests WHERE Best3DeadliftKg > 0
UNION ALL SELECT Sex, 'total', TotalKg, TotalWeightClassKg, TotalEquipment FROM bests WHERE TotalKg > 0
), k AS (
  SELECT *, count(*) OVER (PARTITION BY lift, Sex, weight_class, equipment) AS lifters,
    count(*) OVER (PARTITION BY lift, Sex, weight_class, equipment ORDER BY value RANGE UNBOUNDED PRECEDING) AS n_le
  FROM s WHERE weight_class IS NOT NULL
)
SELECT lift, Sex AS sex, weight_class, equipment, level, lifters, min(value) AS kg
FROM k, (SELECT unnest([10, 25, 50, 75, 90, 95, 99]) AS level)
WHERE 100 * n_le >= level * lifters
GROUP BY lift, Sex, weight_class, equipment, level, lifters
