-- One value per lifter, lift and metric for the men-Raw cohort, each lift set Raw.
WITH c AS (
  SELECT * FROM bests
  WHERE Sex = 'M'
    AND (SquatEquipment = 'Raw' OR BenchEquipment = 'Raw' OR DeadliftEquipment = 'Raw' OR TotalEquipment = 'Raw')
)
SELECT Name, Sex, 'squat' AS lift, 'raw' AS metric, Best3SquatKg AS value, SquatBodyweightKg AS bodyweight, SquatWeightClassKg AS weight_class FROM c WHERE Best3SquatKg > 0 AND SquatEquipment = 'Raw'
UNION ALL SELECT Name, Sex, 'squat', 'wilks', SquatWilks, SquatBodyweightKg, SquatWeightClassKg FROM c WHERE Best3SquatKg > 0 AND SquatEquipment = 'Raw'
UNION ALL SELECT Name, Sex, 'bench', 'raw', Best3BenchKg, BenchBodyweightKg, BenchWeightClassKg FROM c WHERE Best3BenchKg > 0 AND BenchEquipment = 'Raw'
UNION ALL SELECT Name, Sex, 'bench', 'wilks', BenchWilks, BenchBodyweightKg, BenchWeightClassKg FROM c WHERE Best3BenchKg > 0 AND BenchEquipment = 'Raw'
UNION ALL SELECT Name, Sex, 'deadlift', 'raw', Best3DeadliftKg, DeadliftBodyweightKg, DeadliftWeightClassKg FROM c WHERE Best3DeadliftKg > 0 AND DeadliftEquipment = 'Raw'
UNION ALL SELECT Name, Sex, 'deadlift', 'wilks', DeadliftWilks, DeadliftBodyweightKg, DeadliftWeightClassKg FROM c WHERE Best3DeadliftKg > 0 AND DeadliftEquipment = 'Raw'
UNION ALL SELECT Name, Sex, 'total', 'raw', TotalKg, TotalBodyweightKg, TotalWeightClassKg FROM c WHERE TotalKg > 0 AND TotalEquipment = 'Raw'
UNION ALL SELECT Name, Sex, 'total', 'wilks', TotalWilks, TotalBodyweightKg, TotalWeightClassKg FROM c WHERE TotalKg > 0 AND TotalEquipment = 'Raw'
