SELECT row_id, item_id, quantity, reorder_point, export_date AS raised_on,
    min(export_date) FILTER (NOT is_low) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
        AS cleared_on
FROM (SELECT *, quantity <= reorder_point AS is_low FROM inventory_rows)
WHERE item_id IS NOT NULL AND is_low IS NOT NULL
WINDOW w AS (PARTITION BY item_id ORDER BY export_date, row_id)
QUALIFY is_low AND lag(is_low) OVER w IS NOT TRUE
