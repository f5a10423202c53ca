-- uses: text_cells
WITH counts AS (
    SELECT entity, column_name, value, count(*) AS n, min(row_id) AS first_row
    FROM text_cells GROUP BY ALL
)
SELECT entity, column_name, coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS missing,
    count(value) AS unique_values,
    coalesce((list(value ORDER BY n DESC, first_row) FILTER (value IS NOT NULL))[:3], [])
        AS top_values,
    coalesce((list(n ORDER BY n DESC, first_row) FILTER (value IS NOT NULL))[:3], []) AS top_counts,
    10 * count(value) > 9 * sum(n) AS id_like
FROM counts GROUP BY entity, column_name
