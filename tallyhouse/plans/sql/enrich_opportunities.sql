-- uses: deal_versions
SELECT * EXCLUDE (source_file, export_date, arrived_at, is_empty, is_won, is_closed)
FROM deal_versions WHERE NOT is_empty
