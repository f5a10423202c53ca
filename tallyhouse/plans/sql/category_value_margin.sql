-- uses: current_items
SELECT category, count(*) AS item_count, coalesce(sum(inventory_value), 0) AS inventory_value,
    avg(margin_percent) AS avg_margin_pct
FROM current_items WHERE category IS NOT NULL GROUP BY category
