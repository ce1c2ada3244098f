-- Each entry joined with all rules that apply to it; the last one is in force.
WITH e AS (
  SELECT DISTINCT row_id, Federation, Sex, Date, BodyweightKg AS bw, WeightClassKg AS published FROM meet_entries
), a AS (
  SELECT e.*, r.rule_id, r.valid_from, list_sort(list_filter(r.limits_kg, lambda k: k IS NOT NULL)) AS limits
  FROM e LEFT JOIN class_limits r ON r.Federation = e.Federation AND r.Sex = e.Sex AND r.valid_from <= e.Date
), c AS (
  SELECT *, CASE WHEN bw > 0 AND len(limits) > 0 THEN regexp_replace(
      CASE WHEN bw > limits[-1] THEN limits[-1]::VARCHAR || '+' ELSE list_filter(limits, lambda k: k >= bw)[1]::VARCHAR END, '\.0(\+?)$', '\1') END AS class,
    row_number() OVER (PARTITION BY row_id ORDER BY valid_from DESC NULLS LAST, rule_id DESC) AS place,
    max(valid_from) OVER (PARTITION BY row_id) AS newest
  FROM a
)
SELECT row_id, max(rule_id) FILTER (WHERE place = 1) AS rule_id, max(class) FILTER (WHERE place = 1) AS expected_class,
  CASE WHEN any_value(published) IS NULL THEN 'unpublished'
       WHEN max(class) FILTER (WHERE place = 1) IS NULL THEN 'unchecked'
       WHEN max(class) FILTER (WHERE place = 1) = any_value(published) THEN 'right'
       WHEN coalesce(bool_or(class = published AND valid_from < newest), false) THEN 'outdated'
       ELSE 'wrong' END AS status
FROM c GROUP BY row_id
