-- uses: raw_deals, raw_stock
WITH counted AS (
    SELECT 'opportunities' AS entity, count(*) AS total_rows, count(DISTINCT (
        opportunity_id, name, customer, product, amount, probability, stage, region, sales_rep,
        created_date, close_date, actual_revenue, notes, last_modified
    )) AS distinct_rows, count(opportunity_id) - count(DISTINCT opportunity_id) AS repeated_keys
    FROM raw_deals
    UNION ALL
    SELECT 'feedback', count(*), count(DISTINCT (
        feedback_id, customer, feedback_type, rating, comment, submitted_date, responded,
        response_days, source
    )), count(feedback_id) - count(DISTINCT feedback_id)
    FROM feedback_rows
    UNION ALL
    SELECT 'inventory', count(*), count(DISTINCT (
        item_id, sku, product, category, quantity, status, location, reorder_point, unit_cost,
        unit_price, last_updated, supplier, lead_time_days
    )), count(item_id) - count(DISTINCT item_id)
    FROM raw_stock
), scaled AS (
    SELECT *, 10000 * (total_rows - distinct_rows) AS repeats, greatest(total_rows, 1) AS n
    FROM counted
)
SELECT entity, total_rows, total_rows - distinct_rows AS duplicate_rows,
    $half_even(repeats, n) / 100 AS duplicate_pct, repeated_keys
FROM scaled
