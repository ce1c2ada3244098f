-- Histograms of every (lift equipment, class or 'all') cohort with all sexes: a slice
-- row belongs to the cohorts of its lift equipment and of each class its lifter holds.
WITH s AS (
SELECT Name, Sex, 'squat' AS lift, 'raw' AS metric, Best3SquatKg AS value, SquatBodyweightKg AS bodyweight, SquatWeightClassKg AS weight_class, SquatEquipment AS equipment FROM bests WHERE Best3SquatKg > 0
UNION ALL SELECT Name, Sex, 'squat', 'wilks', SquatWilks, SquatBodyweightKg, SquatWeightClassKg, SquatEquipment FROM bests WHERE Best3SquatKg > 0
UNION ALL SELECT Name, Sex, 'bench', 'raw', Best3BenchKg, BenchBodyweightKg, BenchWeightClassKg, BenchEquipment FROM bests WHERE Best3BenchKg > 0
UNION ALL SELECT Name, Sex, 'bench', 'wilks', BenchWilks, BenchBodyweightKg, BenchWeightClassKg, BenchEquipment FROM bests WHERE Best3BenchKg > 0
UNION ALL SELECT Name, Sex, 'deadlift', 'raw', Best3DeadliftKg, DeadliftBodyweightKg, DeadliftWeightClassKg, DeadliftEquipment FROM bests WHERE Best3DeadliftKg > 0
UNION ALL SELECT Name, Sex, 'deadlift', 'wilks', DeadliftWilks, DeadliftBodyweightKg, DeadliftWeightClassKg, DeadliftEquipment FROM bests WHERE Best3DeadliftKg > 0
UNION ALL SELECT Name, Sex, 'total', 'raw', TotalKg, TotalBodyweightKg, TotalWeightClassKg, TotalEquipment FROM bests WHERE TotalKg > 0
UNION ALL SELECT Name, Sex, 'total', 'wilks', TotalWilks, TotalBodyweightKg, TotalWeightClassKg, TotalEquipment FROM bests WHERE TotalKg > 0
), cls AS (
  SELECT Name, Sex, 'all' AS k FROM bests
  UNION SELECT Name, Sex, SquatWeightClassKg FROM bests WHERE SquatWeightClassKg IS NOT NULL
  UNION SELECT Name, Sex, BenchWeightClassKg FROM bests WHERE BenchWeightClassKg IS NOT NULL
  UNION SELECT Name, Sex, DeadliftWeightClassKg FROM bests WHERE DeadliftWeightClassKg IS NOT NULL
  UNION SELECT Name, Sex, TotalWeightClassKg FROM bests WHERE TotalWeightClassKg IS NOT NULL
), r AS (
  SELECT s.equipment, cls.k AS weight_class, s.lift, s.metric, s.Sex, s.value
  FROM s JOIN cls ON s.Name = cls.Name AND s.Sex IS NOT DISTINCT FROM cls.Sex
),
e AS (SELECT equipment, weight_class, lift, metric, min(value) AS mn, max(value) AS mx FROM r GROUP BY ALL),
p AS (SELECT *, greatest(mx - mn, 1e0) / 50e0 AS pad FROM e),
d AS (SELECT equipment, weight_class, lift, metric, greatest(0e0, mn - pad) AS lo, mx + pad AS hi FROM p),
w AS (SELECT equipment, weight_class, lift, metric, lo, (hi - lo) / 50e0 AS width FROM d),
b AS (
  SELECT r.equipment, r.weight_class, r.lift, r.metric, r.Sex AS sex, w.lo, w.width,
         CAST(least(floor((r.value - w.lo) / w.width), 49) AS BIGINT) AS bin
  FROM r JOIN w USING (equipment, weight_class, lift, metric)
  WHERE r.value >= w.lo
)
SELECT equipment, weight_class, lift, metric, sex, bin, lo + bin * width AS bin_lo, lo + bin * width + width AS bin_hi, count(*) AS n
FROM b GROUP BY equipment, weight_class, lift, metric, sex, bin, lo, width
