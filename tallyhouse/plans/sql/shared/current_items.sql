-- uses: item_versions
FROM item_versions
QUALIFY item_id IS NULL
    OR row_number() OVER (PARTITION BY item_id ORDER BY export_date DESC, row_id DESC) = 1
