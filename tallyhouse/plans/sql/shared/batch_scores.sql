-- The score of each entity's enriched rows per source file.
-- uses: deal_versions, form_versions, item_versions
WITH enriched AS (
    SELECT 'opportunities' AS entity, source_file, [
        opportunity_id, name, customer, product, amount::TEXT, probability::TEXT, stage, region,
        sales_rep, created_date::TEXT, close_date::TEXT, actual_revenue::TEXT, notes,
        last_modified::TEXT, days_to_close::TEXT, weighted_amount::TEXT, created_month,
        created_year::TEXT, created_month_name, deal_size, high_value::TEXT
    ] AS cells
    FROM deal_versions WHERE NOT is_empty
    UNION ALL
    SELECT 'feedback', source_file, [
        feedback_id, customer, feedback_type, rating::TEXT, comment, submitted_date::TEXT,
        responded::TEXT, response_days::TEXT, source, has_comment::TEXT, sentiment,
        responded_within_2days::TEXT, submitted_month
    ]
    FROM form_versions
    UNION ALL
    SELECT 'inventory', source_file, [
        item_id, sku, product, category, quantity::TEXT, status, location, reorder_point::TEXT,
        unit_cost::TEXT, unit_price::TEXT, last_updated::TEXT, supplier, lead_time_days::TEXT,
        inventory_value::TEXT, potential_revenue::TEXT, margin::TEXT, margin_percent::TEXT,
        needs_reorder::TEXT, health_score::TEXT, turnover_category
    ]
    FROM item_versions
), scaled AS (
    SELECT entity, source_file, count(*) AS records, sum(len(cells)) AS all_cells,
        10000 * sum(len(cells)) - 5000 * sum(len(cells) - list_count(cells))
            - 3000 * max(len(cells)) * (count(*) - count(DISTINCT cells)) AS points
    FROM enriched GROUP BY entity, source_file
)
SELECT entity, source_file, records, $half_even(points, all_cells) / 100 AS quality_score
FROM scaled
