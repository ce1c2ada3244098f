-- Every bodyweight-versus-value point of the Raw cohort, labelled by series.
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
)
SELECT Name, Sex, lift, metric,
  CASE WHEN Sex = 'M' THEN 'Male Lifters' WHEN Sex = 'F' THEN 'Female Lifters' ELSE Sex || ' Lifters' END AS series,
  bodyweight AS x, value AS y
FROM s WHERE bodyweight > 0
