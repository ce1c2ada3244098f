-- Cohort size for every sex filter, single equipment filter and class filter, by
-- testing every lifter against every filter combination.
WITH sx AS (SELECT 'All' AS f UNION SELECT DISTINCT Sex FROM bests WHERE Sex IS NOT NULL),
eq AS (SELECT '' AS f UNION SELECT SquatEquipment FROM bests WHERE SquatEquipment IS NOT NULL
       UNION SELECT BenchEquipment FROM bests WHERE BenchEquipment IS NOT NULL
       UNION SELECT DeadliftEquipment FROM bests WHERE DeadliftEquipment IS NOT NULL
       UNION SELECT TotalEquipment FROM bests WHERE TotalEquipment IS NOT NULL),
cl AS (SELECT 'all' AS f UNION SELECT SquatWeightClassKg FROM bests WHERE SquatWeightClassKg IS NOT NULL
       UNION SELECT BenchWeightClassKg FROM bests WHERE BenchWeightClassKg IS NOT NULL
       UNION SELECT DeadliftWeightClassKg FROM bests WHERE DeadliftWeightClassKg IS NOT NULL
       UNION SELECT TotalWeightClassKg FROM bests WHERE TotalWeightClassKg IS NOT NULL)
SELECT sx.f AS sex_filter, eq.f AS equipment_filter, cl.f AS class_filter, count(*) AS n_lifters
FROM bests b, sx, eq, cl
WHERE (sx.f = 'All' OR b.Sex = sx.f)
  AND (eq.f = '' OR eq.f IN (b.SquatEquipment, b.BenchEquipment, b.DeadliftEquipment, b.TotalEquipment))
  AND (cl.f = 'all' OR cl.f IN (b.SquatWeightClassKg, b.BenchWeightClassKg, b.DeadliftWeightClassKg, b.TotalWeightClassKg))
GROUP BY sx.f, eq.f, cl.f
