-- uses: deal_versions
FROM deal_versions
QUALIFY opportunity_id IS NULL
    OR row_number() OVER (PARTITION BY opportunity_id ORDER BY export_date DESC, row_id DESC) = 1
