-- uses: current_forms
SELECT * EXCLUDE (source_file, export_date, arrived_at)
    REPLACE (date_trunc('second', submitted_date) AS submitted_date)
FROM current_forms
