-- uses: current_items
SELECT (row_number() OVER (ORDER BY inventory_value DESC, row_id))::INTEGER AS place,
    row_id, item_id, product, inventory_value, quantity, status
FROM current_items WHERE inventory_value IS NOT NULL
QUALIFY place <= 10
