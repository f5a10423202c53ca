-- uses: raw_deals, raw_stock
FROM (
    SELECT 'opportunities' AS entity, row_id, source_file, opportunity_id AS record_key, CASE
        WHEN opportunity_id IS NULL THEN 'missing_key'
        WHEN created_date IS NOT NULL AND $iso(created_date) IS NULL THEN 'bad_date'
        WHEN close_date IS NOT NULL AND $iso(close_date) IS NULL THEN 'bad_date'
        WHEN greatest(length(name), length(customer), length(product)) > 200
            OR greatest(length(region), length(sales_rep)) > 100
            OR greatest(length(opportunity_id), length(stage)) > 50 THEN 'too_long'
        WHEN greatest(abs(amount), abs(actual_revenue)) >= 1e13 THEN 'overflow'
    END AS reason
    FROM raw_deals
    UNION ALL
    SELECT 'feedback', row_id, source_file, feedback_id, CASE
        WHEN feedback_id IS NULL THEN 'missing_key'
        WHEN submitted_date IS NOT NULL AND $iso(submitted_date) IS NULL THEN 'bad_date'
        WHEN length(customer) > 200
            OR greatest(length(feedback_id), length(feedback_type), length(source)) > 50
            THEN 'too_long'
        WHEN response_days IS NOT NULL AND $decimal(response_days) IS NULL THEN 'bad_number'
    END
    FROM feedback_rows
    UNION ALL
    SELECT 'inventory', row_id, source_file, item_id, CASE
        WHEN item_id IS NULL THEN 'missing_key'
        WHEN last_updated IS NOT NULL AND $iso(last_updated) IS NULL THEN 'bad_date'
        WHEN greatest(length(product), length(location), length(supplier)) > 200
            OR greatest(length(sku), length(category)) > 100
            OR greatest(length(item_id), length(status)) > 50 THEN 'too_long'
        WHEN greatest(abs(unit_cost), abs(unit_price)) >= 1e13
            OR abs(100 * (unit_price - unit_cost) / nullif(unit_price, 0)) >= 999.995
            THEN 'overflow'
    END
    FROM raw_stock
)
WHERE reason IS NOT NULL
