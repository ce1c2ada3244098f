-- Percentile within sex, weight class and equipment per lift and metric, by self-join counts.
WITH s AS (
SELECT Name, Sex, 'squat' AS lift, 'raw' AS metric, Best3SquatKg AS value, SquatBodyweightKg AS bodyweight, SquatWeightClassKg AS weight_class, SquatEquipment AS equipment FROM bests WHERE Best3SquatKg > 0
UNION ALL SELECT Name, Sex, 'squat', 'wilks', SquatWilks, SquatBodyweightKg, SquatWeightClassKg, SquatEquipment FROM bests WHERE Best3SquatKg > 0
UNION ALL SELECT Name, Sex, 'bench', 'raw', Best3BenchKg, BenchBodyweightKg, BenchWeightClassKg, BenchEquipment FROM bests WHERE Best3BenchKg > 0
UNION ALL SELECT Name, Sex, 'bench', 'wilks', BenchWilks, BenchBodyweightKg, BenchWeightClassKg, BenchEquipment FROM bests WHERE Best3BenchKg > 0
UNION ALL SELECT Name, Sex, 'deadlift', 'raw', Best3DeadliftKg, DeadliftBodyweightKg, DeadliftWeightClassKg, DeadliftEquipment FROM bests WHERE Best3DeadliftKg > 0
UNION ALL SELECT Name, Sex, 'deadlift', 'wilks', DeadliftWilks, DeadliftBodyweightKg, DeadliftWeightClassKg, DeadliftEquipment FROM bests WHERE Best3DeadliftKg > 0
UNION ALL SELECT Name, Sex, 'total', 'raw', TotalKg, TotalBodyweightKg, TotalWeightClassKg, TotalEquipment FROM bests WHERE TotalKg > 0
UNION ALL SELECT Name, Sex, 'total', 'wilks', TotalWilks, TotalBodyweightKg, TotalWeightClassKg, TotalEquipment FROM bests WHERE TotalKg > 0
), k AS (SELECT * FROM s WHERE weight_class IS NOT NULL)
SELECT a.Name, a.Sex, a.lift, a.metric, a.weight_class, a.equipment, a.value,
  count(*) AS n, count(*) FILTER (WHERE b.value <= a.value) AS n_le,
  100e0 * count(*) FILTER (WHERE b.value <= a.value) / count(*) AS percentile
FROM k a JOIN k b
  ON a.lift = b.lift AND a.metric = b.metric AND a.Sex IS NOT DISTINCT FROM b.Sex
 AND a.weight_class = b.weight_class AND a.equipment = b.equipment
GROUP BY a.Name, a.Sex, a.lift, a.metric, a.weight_class, a.equipment, a.value
