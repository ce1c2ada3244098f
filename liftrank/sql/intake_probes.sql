-- Form submissions cleaned: keep ASCII digits and the first dot of each typed text,
-- read it as a number (null if nothing is left), divide imperial inputs by 2.20462,
-- add the total, the class the bodyweight falls in and the Wilks total.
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
)
SELECT probe_id, sex, bodyweight, squat, bench, deadlift, total, probe_class,
  CASE WHEN total IS NOT NULL AND bodyweight IS NOT NULL AND sex IN ('M', 'F') THEN (total * 600e0) / nullif(den, 0e0) END AS total_wilks
FROM clean
