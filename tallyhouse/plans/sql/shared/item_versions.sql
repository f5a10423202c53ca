-- uses: raw_stock
SELECT * REPLACE ($iso(last_updated) AS last_updated),
    quantity * unit_cost AS inventory_value,
    quantity * unit_price AS potential_revenue,
    unit_price - unit_cost AS margin,
    round_even(100 * (unit_price - unit_cost) / nullif(unit_price, 0), 2) AS margin_percent,
    (quantity <= reorder_point) IS TRUE AS needs_reorder,
    CASE status WHEN 'In Stock' THEN 100 WHEN 'Low Stock' THEN 50 WHEN 'On Order' THEN 25
         ELSE 0 END AS health_score,
    CASE WHEN quantity > 3 * reorder_point::BIGINT THEN 'High'
         WHEN quantity > reorder_point THEN 'Medium' ELSE 'Low' END AS turnover_category
FROM raw_stock
