-- uses: form_versions
FROM form_versions
QUALIFY feedback_id IS NULL
    OR row_number() OVER (PARTITION BY feedback_id ORDER BY export_date DESC, row_id DESC) = 1
