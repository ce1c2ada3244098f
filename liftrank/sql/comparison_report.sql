-- Each probe's percentile in its cohort and among peers within 5 kg, by testing every
-- probe against every slice row (cohort filters applied literally).
WITH k AS (
  SELECT probe_id, sex, units, equipment, weight_class,
    regexp_replace(bodyweight_text, '[^0-9.]', '', 'g') AS bw_k, regexp_replace(squat_text, '[^0-9.]', '', 'g') AS sq_k,
    regexp_replace(bench_text, '[^0-9.]', '', 'g') AS bp_k, regexp_replace(deadlift_text, '[^0-9.]', '', 'g') AS dl_k
  FROM probes
), n AS (
  SELECT *,
    CASE WHEN strpos(bw_k, '.') > 0 THEN substr(bw_k, 1, strpos(bw_k, '.')) || replace(substr(bw_k, strpos(bw_k, '.') + 1), '.', '') ELSE bw_k END AS bw_n,
    CASE WHEN strpos(sq_k, '.') > 0 THEN substr(sq_k, 1, strpos(sq_k, '.')) || replace(substr(sq_k, strpos(sq_k, '.') + 1), '.', '') ELSE sq_k END AS sq_n,
    CASE WHEN strpos(bp_k, '.') > 0 THEN substr(bp_k, 1, strpos(bp_k, '.')) || replace(substr(bp_k, strpos(bp_k, '.') + 1), '.', '') ELSE bp_k END AS bp_n,
    CASE WHEN strpos(dl_k, '.') > 0 THEN substr(dl_k, 1, strpos(dl_k, '.')) || replace(substr(dl_k, strpos(dl_k, '.') + 1), '.', '') ELSE dl_k END AS dl_n
  FROM k
), v AS (
  SELECT probe_id, sex, units, equipment, weight_class,
    CASE WHEN bw_n IN ('', '.') THEN NULL ELSE CAST(bw_n AS DOUBLE) END AS bw_v,
    CASE WHEN sq_n IN ('', '.') THEN NULL ELSE CAST(sq_n AS DOUBLE) END AS sq_v,
    CASE WHEN bp_n IN ('', '.') THEN NULL ELSE CAST(bp_n AS DOUBLE) END AS bp_v,
    CASE WHEN dl_n IN ('', '.') THEN NULL ELSE CAST(dl_n AS DOUBLE) END AS dl_v
  FROM n
), kg AS (
  SELECT probe_id, sex, units, equipment, weight_class,
    CASE WHEN units = 'imperial' THEN bw_v / 2.20462e0 ELSE bw_v END AS bodyweight,
    CASE WHEN units = 'imperial' THEN sq_v / 2.20462e0 ELSE sq_v END AS squat,
    CASE WHEN units = 'imperial' THEN bp_v / 2.20462e0 ELSE bp_v END AS bench,
    CASE WHEN units = 'imperial' THEN dl_v / 2.20462e0 ELSE dl_v END AS deadlift
  FROM v
), clean AS (
  SELECT *, squat + bench + deadlift AS total,
    CASE WHEN bodyweight IS NULL THEN NULL
         WHEN sex = 'M' THEN CASE WHEN bodyweight <= 59 THEN '59kg' WHEN bodyweight <= 66 THEN '66kg' WHEN bodyweight <= 74 THEN '74kg'
           WHEN bodyweight <= 83 THEN '83kg' WHEN bodyweight <= 93 THEN '93kg' WHEN bodyweight <= 105 THEN '105kg'
           WHEN bodyweight <= 120 THEN '120kg' ELSE '120kg+' END
         WHEN sex = 'F' THEN CASE WHEN bodyweight <= 47 THEN '47kg' WHEN bodyweight <= 52 THEN '52kg' WHEN bodyweight <= 57 THEN '57kg'
           WHEN bodyweight <= 63 THEN '63kg' WHEN bodyweight <= 69 THEN '69kg' WHEN bodyweight <= 76 THEN '76kg'
           WHEN bodyweight <= 84 THEN '84kg' ELSE '84kg+' END
         ELSE 'Unknown' END AS probe_class,
    CASE WHEN sex = 'M' THEN 47.46178854e0 + bodyweight * (8.472061379e0 + bodyweight * (0.07369410346e0 + bodyweight * (-0.001395833811e0 + bodyweight * (7.07665973070743e-06 + bodyweight * -1.20804336482315e-08)))) ELSE -125.4255398e0 + bodyweight * (13.71219419e0 + bodyweight * (-0.03307250631e0 + bodyweight * (-0.001050400051e0 + bodyweight * (9.38773881462799e-06 + bodyweight * -2.3334613884954e-08)))) END AS den
  FROM kg
),
s AS (
SELECT Name, Sex, 'squat' AS lift, 'raw' AS metric, Best3SquatKg AS value, SquatBodyweightKg AS bodyweight, SquatWeightClassKg AS weight_class, SquatEquipment AS equipment FROM bests WHERE Best3SquatKg > 0
UNION ALL SELECT Name, Sex, 'squat', 'wilks', SquatWilks, SquatBodyweightKg, SquatWeightClassKg, SquatEquipment FROM bests WHERE Best3SquatKg > 0
UNION ALL SELECT Name, Sex, 'bench', 'raw', Best3BenchKg, BenchBodyweightKg, BenchWeightClassKg, BenchEquipment FROM bests WHERE Best3BenchKg > 0
UNION ALL SELECT Name, Sex, 'bench', 'wilks', BenchWilks, BenchBodyweightKg, BenchWeightClassKg, BenchEquipment FROM bests WHERE Best3BenchKg > 0
UNION ALL SELECT Name, Sex, 'deadlift', 'raw', Best3DeadliftKg, DeadliftBodyweightKg, DeadliftWeightClassKg, DeadliftEquipment FROM bests WHERE Best3DeadliftKg > 0
UNION ALL SELECT Name, Sex, 'deadlift', 'wilks', DeadliftWilks, DeadliftBodyweightKg, DeadliftWeightClassKg, DeadliftEquipment FROM bests WHERE Best3DeadliftKg > 0
UNION ALL SELECT Name, Sex, 'total', 'raw', TotalKg, TotalBodyweightKg, TotalWeightClassKg, TotalEquipment FROM bests WHERE TotalKg > 0
UNION ALL SELECT Name, Sex, 'total', 'wilks', TotalWilks, TotalBodyweightKg, TotalWeightClassKg, TotalEquipment FROM bests WHERE TotalKg > 0
), sc AS (
  SELECT s.*, b.SquatWeightClassKg AS c1, b.BenchWeightClassKg AS c2, b.DeadliftWeightClassKg AS c3, b.TotalWeightClassKg AS c4
  FROM s JOIN bests b ON s.Name = b.Name AND s.Sex IS NOT DISTINCT FROM b.Sex
), pv AS (
SELECT probe_id, sex, bodyweight, equipment, weight_class AS klass, 'squat' AS lift, 'raw' AS metric, squat AS value FROM clean
  UNION ALL SELECT probe_id, sex, bodyweight, equipment, weight_class AS klass, 'squat' AS lift, 'wilks' AS metric, CASE WHEN squat IS NOT NULL AND bodyweight IS NOT NULL AND sex IN ('M', 'F') THEN (squat * 600e0) / nullif(den, 0e0) END AS value FROM clean
  UNION ALL SELECT probe_id, sex, bodyweight, equipment, weight_class AS klass, 'bench' AS lift, 'raw' AS metric, bench AS value FROM clean
  UNION ALL SELECT probe_id, sex, bodyweight, equipment, weight_class AS klass, 'bench' AS lift, 'wilks' AS metric, CASE WHEN bench IS NOT NULL AND bodyweight IS NOT NULL AND sex IN ('M', 'F') THEN (bench * 600e0) / nullif(den, 0e0) END AS value FROM clean
  UNION ALL SELECT probe_id, sex, bodyweight, equipment, weight_class AS klass, 'deadlift' AS lift, 'raw' AS metric, deadlift AS value FROM clean
  UNION ALL SELECT probe_id, sex, bodyweight, equipment, weight_class AS klass, 'deadlift' AS lift, 'wilks' AS metric, CASE WHEN deadlift IS NOT NULL AND bodyweight IS NOT NULL AND sex IN ('M', 'F') THEN (deadlift * 600e0) / nullif(den, 0e0) END AS value FROM clean
  UNION ALL SELECT probe_id, sex, bodyweight, equipment, weight_class AS klass, 'total' AS lift, 'raw' AS metric, total AS value FROM clean
  UNION ALL SELECT probe_id, sex, bodyweight, equipment, weight_class AS klass, 'total' AS lift, 'wilks' AS metric, CASE WHEN total IS NOT NULL AND bodyweight IS NOT NULL AND sex IN ('M', 'F') THEN (total * 600e0) / nullif(den, 0e0) END AS value FROM clean
), q AS (
  SELECT *, list_distinct(list_filter(coalesce(equipment, []::VARCHAR[]), lambda x: x IS NOT NULL)) AS eqs FROM pv
)
SELECT q.probe_id, q.lift, q.metric, q.value,
  count(sc.Name) AS n,
  CASE WHEN q.value > 0 AND count(sc.Name) > 0 THEN count(sc.Name) FILTER (WHERE sc.value <= q.value) END AS n_le,
  CASE WHEN q.value > 0 AND count(sc.Name) > 0 THEN 100e0 * count(sc.Name) FILTER (WHERE sc.value <= q.value) / count(sc.Name) END AS percentile,
  CASE WHEN q.value > 0 AND q.bodyweight > 0 THEN count(sc.Name) FILTER (WHERE sc.bodyweight > 0 AND sc.bodyweight BETWEEN q.bodyweight - 5e0 AND q.bodyweight + 5e0) END AS peer_n,
  CASE WHEN q.value > 0 AND q.bodyweight > 0 THEN count(sc.Name) FILTER (WHERE sc.bodyweight > 0 AND sc.bodyweight BETWEEN q.bodyweight - 5e0 AND q.bodyweight + 5e0 AND sc.value <= q.value) END AS peer_n_le,
  CASE WHEN q.value > 0 AND q.bodyweight > 0 AND count(sc.Name) FILTER (WHERE sc.bodyweight > 0 AND sc.bodyweight BETWEEN q.bodyweight - 5e0 AND q.bodyweight + 5e0) > 0
       THEN 100e0 * count(sc.Name) FILTER (WHERE sc.bodyweight > 0 AND sc.bodyweight BETWEEN q.bodyweight - 5e0 AND q.bodyweight + 5e0 AND sc.value <= q.value)
            / count(sc.Name) FILTER (WHERE sc.bodyweight > 0 AND sc.bodyweight BETWEEN q.bodyweight - 5e0 AND q.bodyweight + 5e0) END AS peer_percentile
FROM q LEFT JOIN sc
  ON sc.lift = q.lift AND sc.metric = q.metric
 AND (q.sex IS NULL OR q.sex IN ('', 'All') OR sc.Sex = q.sex)
 AND (len(q.eqs) = 0 OR list_contains(q.eqs, sc.equipment))
 AND (q.klass IS NULL OR q.klass IN ('', 'all') OR q.klass IN (sc.c1, sc.c2, sc.c3, sc.c4))
GROUP BY q.probe_id, q.lift, q.metric, q.value, q.bodyweight
