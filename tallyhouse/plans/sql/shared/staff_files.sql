-- Per staff file: its counts, and its score from exact integer arithmetic.
-- uses: staff, staff_columns
WITH counted AS (
    SELECT *, n - distinct_rows AS duplicate_rows, 10000 * (n - distinct_rows) AS scaled_repeats
    FROM (
        SELECT file_name, max(n) AS n, sum(missing)::BIGINT AS missing_cells,
            max(missing) AS worst_column, sum(outliers)::BIGINT AS outliers
        FROM staff_columns GROUP BY ALL
    ) JOIN (
        SELECT file_name, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM staff) GROUP BY ALL
    ) USING (file_name)
), scaled AS (
    SELECT *, $half_even(scaled_repeats, n) AS repeat_hundredths, 10 * n AS tenth,
        (10000 - least(1500, repeat_hundredths) - least(1000, 10 * outliers)) * n
            - least(2000 * n, 2000 * missing_cells) AS points
    FROM counted
)
SELECT *, $half_even(points, tenth) / 10 AS quality_score FROM scaled
