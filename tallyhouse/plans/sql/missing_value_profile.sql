-- uses: number_cells, text_cells
WITH cells AS (
    SELECT entity, column_name, value IS NULL AS is_missing FROM number_cells
    UNION ALL SELECT entity, column_name, value IS NULL FROM text_cells
    UNION ALL SELECT 'feedback', 'responded', responded IS NULL FROM feedback_rows
), counted AS (
    SELECT entity, column_name, count(*) AS n, count(*) FILTER (is_missing) AS missing,
        10000 * missing AS scaled
    FROM cells GROUP BY entity, column_name
)
SELECT entity, column_name, missing, $half_even(scaled, n) / 100 AS missing_pct,
    5 * missing > n AS high_missing
FROM counted WHERE missing > 0
