-- uses: form_versions
SELECT * EXCLUDE (source_file, export_date, arrived_at) FROM form_versions
