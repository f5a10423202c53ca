-- uses: current_items
SELECT *, row_number() OVER w AS place,
    100 * sum(inventory_value) OVER w / sum(inventory_value) OVER () AS cumulative_pct
FROM (
    SELECT row_id, item_id, product, round_even(inventory_value, 2) AS inventory_value
    FROM current_items
)
WHERE inventory_value > 0 WINDOW w AS (ORDER BY inventory_value DESC, row_id)
