-- Personal bests kept apart per equipment: the window and the pivot are keyed by
-- (Equipment, Name, Sex); otherwise as the personal bests.
WITH e AS (
  SELECT row_id, Name, Sex, Equipment,
         coalesce(BodyweightKg, 0e0) AS bw, coalesce(Age, 0e0) AS age,
         coalesce(Best3SquatKg, 0e0) AS squat, coalesce(Best3BenchKg, 0e0) AS bench,
         coalesce(Best3DeadliftKg, 0e0) AS deadlift, coalesce(TotalKg, 0e0) AS total
  FROM meet_entries
  WHERE coalesce(Best3SquatKg, 0e0) > 0 OR coalesce(Best3BenchKg, 0e0) > 0
     OR coalesce(Best3DeadliftKg, 0e0) > 0 OR coalesce(TotalKg, 0e0) > 0
),
long AS (
  SELECT row_id, Name, Sex, Equipment, bw, age, 'squat' AS lift, squat AS v FROM e
  UNION ALL SELECT row_id, Name, Sex, Equipment, bw, age, 'bench', bench FROM e
  UNION ALL SELECT row_id, Name, Sex, Equipment, bw, age, 'deadlift', deadlift FROM e
  UNION ALL SELECT row_id, Name, Sex, Equipment, bw, age, 'total', total FROM e
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY Equipment, Name, Sex, lift ORDER BY v DESC, row_id) AS rn
  FROM long WHERE v > 0
),
best AS (
  SELECT Name, Sex, lift, v, Equipment, bw,
    CASE WHEN bw <= 0 THEN NULL
         WHEN Sex = 'M' THEN CASE
           WHEN age > 0 AND age < 23 AND bw <= 53 THEN '53kg'
           WHEN bw <= 59 THEN '59kg' WHEN bw <= 66 THEN '66kg' WHEN bw <= 74 THEN '74kg'
           WHEN bw <= 83 THEN '83kg' WHEN bw <= 93 THEN '93kg' WHEN bw <= 105 THEN '105kg'
           WHEN bw <= 120 THEN '120kg' ELSE '120kg+' END
         WHEN Sex = 'F' THEN CASE
           WHEN age > 0 AND age < 23 AND bw <= 43 THEN '43kg'
           WHEN bw <= 47 THEN '47kg' WHEN bw <= 52 THEN '52kg' WHEN bw <= 57 THEN '57kg'
           WHEN bw <= 63 THEN '63kg' WHEN bw <= 69 THEN '69kg' WHEN bw <= 76 THEN '76kg'
           WHEN bw <= 84 THEN '84kg' ELSE '84kg+' END
    END AS cls,
    CASE WHEN bw > 0 THEN (v * 600e0) / nullif(CASE WHEN Sex = 'M'
      THEN 47.46178854e0 + bw * (8.472061379e0 + bw * (0.07369410346e0 + bw * (-0.001395833811e0
           + bw * (7.07665973070743e-06 + bw * -1.20804336482315e-08))))
      ELSE -125.4255398e0 + bw * (13.71219419e0 + bw * (-0.03307250631e0 + bw * (-0.001050400051e0
           + bw * (9.38773881462799e-06 + bw * -2.3334613884954e-08)))) END, 0e0)
    ELSE 0e0 END AS wilks
  FROM ranked WHERE rn = 1
)
SELECT Equipment, Name, Sex,
  coalesce(max(CASE WHEN lift = 'squat' THEN v END), 0e0) AS Best3SquatKg,
  max(CASE WHEN lift = 'squat' THEN Equipment END) AS SquatEquipment,
  max(CASE WHEN lift = 'squat' THEN bw END) AS SquatBodyweightKg,
  max(CASE WHEN lift = 'squat' THEN cls END) AS SquatWeightClassKg,
  coalesce(max(CASE WHEN lift = 'squat' THEN wilks END), 0e0) AS SquatWilks,
  coalesce(max(CASE WHEN lift = 'bench' THEN v END), 0e0) AS Best3BenchKg,
  max(CASE WHEN lift = 'bench' THEN Equipment END) AS BenchEquipment,
  max(CASE WHEN lift = 'bench' THEN bw END) AS BenchBodyweightKg,
  max(CASE WHEN lift = 'bench' THEN cls END) AS BenchWeightClassKg,
  coalesce(max(CASE WHEN lift = 'bench' THEN wilks END), 0e0) AS BenchWilks,
  coalesce(max(CASE WHEN lift = 'deadlift' THEN v END), 0e0) AS Best3DeadliftKg,
  max(CASE WHEN lift = 'deadlift' THEN Equipment END) AS DeadliftEquipment,
  max(CASE WHEN lift = 'deadlift' THEN bw END) AS DeadliftBodyweightKg,
  max(CASE WHEN lift = 'deadlift' THEN cls END) AS DeadliftWeightClassKg,
  coalesce(max(CASE WHEN lift = 'deadlift' THEN wilks END), 0e0) AS DeadliftWilks,
  coalesce(max(CASE WHEN lift = 'total' THEN v END), 0e0) AS TotalKg,
  max(CASE WHEN lift = 'total' THEN Equipment END) AS TotalEquipment,
  max(CASE WHEN lift = 'total' THEN bw END) AS TotalBodyweightKg,
  max(CASE WHEN lift = 'total' THEN cls END) AS TotalWeightClassKg,
  coalesce(max(CASE WHEN lift = 'total' THEN wilks END), 0e0) AS TotalWilks
FROM best
GROUP BY Equipment, Name, Sex
