-- Entry-quality counts, one row per rule; repeats count except for the repeat rule itself.
WITH r AS (
  SELECT
    sum(CASE WHEN NOT (coalesce(Best3SquatKg, 0e0) > 0 OR coalesce(Best3BenchKg, 0e0) > 0
                    OR coalesce(Best3DeadliftKg, 0e0) > 0 OR coalesce(TotalKg, 0e0) > 0) THEN 1 ELSE 0 END) AS no_positive_measure,
    sum(CASE WHEN Best3SquatKg < 0 OR Best3BenchKg < 0 OR Best3DeadliftKg < 0 OR TotalKg < 0 THEN 1 ELSE 0 END) AS negative_measure,
    sum(CASE WHEN Sex IS NULL OR Sex NOT IN ('M', 'F') THEN 1 ELSE 0 END) AS sex_not_m_or_f,
    sum(CASE WHEN BodyweightKg IS NULL OR BodyweightKg <= 0 THEN 1 ELSE 0 END) AS no_bodyweight,
    count(*) - count(DISTINCT row_id) AS repeated_row
  FROM meet_entries
)
SELECT 'no_positive_measure' AS rule, CAST(no_positive_measure AS BIGINT) AS rows FROM r
UNION ALL SELECT 'negative_measure', CAST(negative_measure AS BIGINT) FROM r
UNION ALL SELECT 'sex_not_m_or_f', CAST(sex_not_m_or_f AS BIGINT) FROM r
UNION ALL SELECT 'no_bodyweight', CAST(no_bodyweight AS BIGINT) FROM r
UNION ALL SELECT 'repeated_row', CAST(repeated_row AS BIGINT) FROM r
