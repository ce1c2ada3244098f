-- The cohort of men with some lift set Raw, any class: bests rows unchanged.
SELECT * FROM bests
WHERE Sex = 'M'
  AND (SquatEquipment = 'Raw' OR BenchEquipment = 'Raw' OR DeadliftEquipment = 'Raw' OR TotalEquipment = 'Raw')
