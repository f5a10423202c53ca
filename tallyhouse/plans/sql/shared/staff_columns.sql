-- Per staff file and column: nulls, outliers of numbers and distinct values of text.
-- uses: staff
WITH numbers AS (
    SELECT file_name, unnest(['age', 'salary']) AS column_name, unnest([age, salary]) AS value
    FROM staff
), fenced AS (
    SELECT *, quantile_cont(value, 0.25) OVER w AS q1, quantile_cont(value, 0.75) OVER w AS q3
    FROM numbers WINDOW w AS (PARTITION BY file_name, column_name)
)
SELECT file_name, column_name, count(*) AS n, count(*) - count(value) AS missing,
    count(*) FILTER (value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS outliers,
    0 AS distinct_values
FROM fenced GROUP BY file_name, column_name
UNION ALL
SELECT file_name, column_name, count(*), count(*) - count(value), 0, count(DISTINCT value)
FROM staff UNPIVOT INCLUDE NULLS (value FOR column_name IN (name, department, join_date))
GROUP BY file_name, column_name
