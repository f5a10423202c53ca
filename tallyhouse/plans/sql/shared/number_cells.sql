-- uses: raw_deals, raw_stock
SELECT 'opportunities' AS entity, row_id,
    unnest(['amount', 'probability', 'actual_revenue']) AS column_name,
    unnest([amount, probability, actual_revenue]) AS value
FROM raw_deals
UNION ALL
SELECT 'feedback', row_id, 'rating', rating FROM feedback_rows
UNION ALL
SELECT 'inventory', row_id,
    unnest(['quantity', 'reorder_point', 'unit_cost', 'unit_price', 'lead_time_days']),
    unnest([quantity, reorder_point, unit_cost, unit_price, lead_time_days])
FROM raw_stock
