SELECT 'opportunities' AS entity, row_id, column_name, value
FROM opportunity_rows UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    opportunity_id, name, customer, product, stage, region, sales_rep, created_date, close_date,
    notes, last_modified
))
UNION ALL
SELECT 'feedback', row_id, column_name, value
FROM feedback_rows UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    feedback_id, customer, feedback_type, comment, submitted_date, response_days, source
))
UNION ALL
SELECT 'inventory', row_id, column_name, value
FROM inventory_rows UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    item_id, sku, product, category, status, location, last_updated, supplier
))
