-- uses: current_items
SELECT * EXCLUDE (source_file, export_date, arrived_at)
    REPLACE (date_trunc('second', last_updated) AS last_updated)
FROM current_items
