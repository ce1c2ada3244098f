-- The bests with weights in pounds (2.20462 lb per kg); scores and labels unchanged.
SELECT Name, Sex,
  Best3SquatKg * 2.20462e0 AS Best3SquatKg, SquatEquipment, SquatBodyweightKg * 2.20462e0 AS SquatBodyweightKg, SquatWeightClassKg, SquatWilks,
  Best3BenchKg * 2.20462e0 AS Best3BenchKg, BenchEquipment, BenchBodyweightKg * 2.20462e0 AS BenchBodyweightKg, BenchWeightClassKg, BenchWilks,
  Best3DeadliftKg * 2.20462e0 AS Best3DeadliftKg, DeadliftEquipment, DeadliftBodyweightKg * 2.20462e0 AS DeadliftBodyweightKg, DeadliftWeightClassKg, DeadliftWilks,
  TotalKg * 2.20462e0 AS TotalKg, TotalEquipment, TotalBodyweightKg * 2.20462e0 AS TotalBodyweightKg, TotalWeightClassKg, TotalWilks
FROM bests
