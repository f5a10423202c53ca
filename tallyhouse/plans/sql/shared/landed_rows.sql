-- The landing columns and the key of all three entities.
-- uses: raw_deals
SELECT 'opportunities' AS entity, row_id, source_file, export_date, arrived_at,
    opportunity_id AS record_key, NOT is_empty AS loads
FROM raw_deals
UNION ALL
SELECT 'feedback', row_id, source_file, export_date, arrived_at, feedback_id, true
FROM feedback_rows
UNION ALL
SELECT 'inventory', row_id, source_file, export_date, arrived_at, item_id, true
FROM inventory_rows
