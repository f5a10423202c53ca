-- uses: current_deals, current_items
SELECT product, coalesce(revenue, 0) AS total_revenue, coalesce(sold, 0) AS units_sold,
    coalesce(worth, 0) AS inventory_value, coalesce(units, 0)::BIGINT AS quantity,
    coalesce(margin, 0) AS margin_percent
FROM (
    SELECT product, round_even(sum(amount), 2) AS revenue, count(amount) AS sold
    FROM current_deals WHERE is_won AND product IS NOT NULL GROUP BY ALL
) FULL JOIN (
    SELECT product, sum(inventory_value) AS worth, sum(quantity) AS units,
        avg(margin_percent) AS margin
    FROM current_items WHERE product IS NOT NULL GROUP BY ALL
) USING (product)
