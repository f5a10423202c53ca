-- uses: landed_rows
SELECT arrived_at::DATE AS load_date, entity, count(DISTINCT source_file) AS batches,
    count(*) AS total_records
FROM landed_rows WHERE loads GROUP BY ALL
