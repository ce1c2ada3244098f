-- 100 evenly spaced points on each Raw-cohort trend line, from the lightest to the heaviest lifter.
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
t AS (
  SELECT lift, metric, Sex AS sex, regr_slope(value, bodyweight) AS slope, regr_intercept(value, bodyweight) AS intercept,
    min(bodyweight) AS x_min, max(bodyweight) AS x_max
  FROM s WHERE bodyweight > 0 AND Sex IN ('M', 'F')
  GROUP BY lift, metric, Sex
  HAVING regr_count(value, bodyweight) >= 10 AND min(bodyweight) < max(bodyweight)
)
SELECT lift, metric, sex, CAST(i AS BIGINT) AS i, x_min + i * (x_max - x_min) / 99e0 AS x,
  intercept + slope * (x_min + i * (x_max - x_min) / 99e0) AS y_hat
FROM t, range(0, 100) r(i)
