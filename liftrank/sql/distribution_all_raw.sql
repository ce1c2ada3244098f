-- Histograms of the Raw cohort (all sexes, all classes): 50 bins per lift and metric,
-- shared by the sexes; bins closed on the left, the last one also on the right.
WITH c AS (
  SELECT * FROM bests
  WHERE SquatEquipment = 'Raw' OR BenchEquipment = 'Raw' OR DeadliftEquipment = 'Raw' OR TotalEquipment = 'Raw'
), s AS (
  SELECT Name, Sex, 'squat' AS lift, 'raw' AS metric, Best3SquatKg AS value, SquatBodyweightKg AS bodyweight FROM c WHERE Best3SquatKg > 0 AND SquatEquipment = 'Raw'
  UNION ALL SELECT Name, Sex, 'squat', 'wilks', SquatWilks, SquatBodyweightKg FROM c WHERE Best3SquatKg > 0 AND SquatEquipment = 'Raw'
  UNION ALL SELECT Name, Sex, 'bench', 'raw', Best3BenchKg, BenchBodyweightKg FROM c WHERE Best3BenchKg > 0 AND BenchEquipment = 'Raw'
  UNION ALL SELECT Name, Sex, 'bench', 'wilks', BenchWilks, BenchBodyweightKg FROM c WHERE Best3BenchKg > 0 AND BenchEquipment = 'Raw'
  UNION ALL SELECT Name, Sex, 'deadlift', 'raw', Best3DeadliftKg, DeadliftBodyweightKg FROM c WHERE Best3DeadliftKg > 0 AND DeadliftEquipment = 'Raw'
  UNION ALL SELECT Name, Sex, 'deadlift', 'wilks', DeadliftWilks, DeadliftBodyweightKg FROM c WHERE Best3DeadliftKg > 0 AND DeadliftEquipment = 'Raw'
  UNION ALL SELECT Name, Sex, 'total', 'raw', TotalKg, TotalBodyweightKg FROM c WHERE TotalKg > 0 AND TotalEquipment = 'Raw'
  UNION ALL SELECT Name, Sex, 'total', 'wilks', TotalWilks, TotalBodyweightKg FROM c WHERE TotalKg > 0 AND TotalEquipment = 'Raw'
),
e AS (SELECT lift, metric, min(value) AS mn, max(value) AS mx FROM s GROUP BY lift, metric),
p AS (SELECT lift, metric, mn, mx, greatest(mx - mn, 1e0) / 50e0 AS pad FROM e),
d AS (SELECT lift, metric, greatest(0e0, mn - pad) AS lo, mx + pad AS hi FROM p),
w AS (SELECT lift, metric, lo, (hi - lo) / 50e0 AS width FROM d),
b AS (
  SELECT s.lift, s.metric, s.Sex AS sex, w.lo, w.width,
         CAST(least(floor((s.value - w.lo) / w.width), 49) AS BIGINT) AS bin
  FROM s JOIN w ON s.lift = w.lift AND s.metric = w.metric
  WHERE s.value >= w.lo
)
SELECT lift, metric, sex, bin, lo + bin * width AS bin_lo, lo + bin * width + width AS bin_hi, count(*) AS n
FROM b GROUP BY lift, metric, sex, bin, lo, width
