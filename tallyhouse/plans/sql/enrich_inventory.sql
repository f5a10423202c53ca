-- uses: item_versions
SELECT * EXCLUDE (source_file, export_date, arrived_at) FROM item_versions
