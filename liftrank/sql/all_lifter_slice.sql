-- Every lifter's value per lift and metric (no cohort filter), with that lift's
-- bodyweight, class and equipment: the slice the all-lifter standings read.
SELECT Name, Sex, 'squat' AS lift, 'raw' AS metric, Best3SquatKg AS value, SquatBodyweightKg AS bodyweight, SquatWeightClassKg AS weight_class, SquatEquipment AS equipment FROM bests WHERE Best3SquatKg > 0
UNION ALL SELECT Name, Sex, 'squat', 'wilks', SquatWilks, SquatBodyweightKg, SquatWeightClassKg, SquatEquipment FROM bests WHERE Best3SquatKg > 0
UNION ALL SELECT Name, Sex, 'bench', 'raw', Best3BenchKg, BenchBodyweightKg, BenchWeightClassKg, BenchEquipment FROM bests WHERE Best3BenchKg > 0
UNION ALL SELECT Name, Sex, 'bench', 'wilks', BenchWilks, BenchBodyweightKg, BenchWeightClassKg, BenchEquipment FROM bests WHERE Best3BenchKg > 0
UNION ALL SELECT Name, Sex, 'deadlift', 'raw', Best3DeadliftKg, DeadliftBodyweightKg, DeadliftWeightClassKg, DeadliftEquipment FROM bests WHERE Best3DeadliftKg > 0
UNION ALL SELECT Name, Sex, 'deadlift', 'wilks', DeadliftWilks, DeadliftBodyweightKg, DeadliftWeightClassKg, DeadliftEquipment FROM bests WHERE Best3DeadliftKg > 0
UNION ALL SELECT Name, Sex, 'total', 'raw', TotalKg, TotalBodyweightKg, TotalWeightClassKg, TotalEquipment FROM bests WHERE TotalKg > 0
UNION ALL SELECT Name, Sex, 'total', 'wilks', TotalWilks, TotalBodyweightKg, TotalWeightClassKg, TotalEquipment FROM bests WHERE TotalKg > 0
