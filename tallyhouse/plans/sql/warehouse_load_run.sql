-- uses: landed_rows
SELECT entity, source_file, count(*) FILTER (loads) AS records_loaded,
    count(*) FILTER (loads AND (record_key IS NULL OR age = 1)) AS records_current,
    'success' AS status
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY entity, record_key ORDER BY export_date DESC, row_id DESC
    ) AS age
    FROM landed_rows
)
GROUP BY entity, source_file
