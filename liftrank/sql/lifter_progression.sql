-- Best total per lifter and year, less that of the latest earlier year, found by a join.
WITH y AS (
  SELECT Name, Sex, year(Date) AS year, max(TotalKg) AS best_total FROM meet_entries WHERE TotalKg > 0 GROUP BY ALL
)
SELECT y.Name, y.Sex, y.year, y.best_total, y.best_total - arg_max(b.best_total, b.year) AS change
FROM y LEFT JOIN y b ON y.Name = b.Name AND y.Sex IS NOT DISTINCT FROM b.Sex AND b.year < y.year
GROUP BY y.Name, y.Sex, y.year, y.best_total
