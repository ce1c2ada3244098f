-- Wilks score of each measure of every distinct entry (2020 coefficients, numerator 600):
-- 0 unless measure and bodyweight are > 0; male coefficients for 'M', female for all else.
WITH e AS (
  SELECT DISTINCT row_id, Sex, coalesce(BodyweightKg, 0e0) AS w,
    coalesce(Best3SquatKg, 0e0) AS sq, coalesce(Best3BenchKg, 0e0) AS bp,
    coalesce(Best3DeadliftKg, 0e0) AS dl, coalesce(TotalKg, 0e0) AS tot
  FROM meet_entries
), d AS (
  SELECT *, CASE WHEN Sex = 'M'
      THEN 47.46178854e0 + w * (8.472061379e0 + w * (0.07369410346e0 + w * (-0.001395833811e0
           + w * (7.07665973070743e-06 + w * -1.20804336482315e-08))))
      ELSE -125.4255398e0 + w * (13.71219419e0 + w * (-0.03307250631e0 + w * (-0.001050400051e0
           + w * (9.38773881462799e-06 + w * -2.3334613884954e-08)))) END AS den
  FROM e
)
SELECT row_id,
  CASE WHEN sq > 0 AND w > 0 THEN (sq * 600e0) / nullif(den, 0e0) ELSE 0e0 END AS SquatWilks,
  CASE WHEN bp > 0 AND w > 0 THEN (bp * 600e0) / nullif(den, 0e0) ELSE 0e0 END AS BenchWilks,
  CASE WHEN dl > 0 AND w > 0 THEN (dl * 600e0) / nullif(den, 0e0) ELSE 0e0 END AS DeadliftWilks,
  CASE WHEN tot > 0 AND w > 0 THEN (tot * 600e0) / nullif(den, 0e0) ELSE 0e0 END AS TotalWilks
FROM d
