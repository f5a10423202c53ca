SELECT row_id, item_id, quantity, status,
    CASE WHEN quantity >= 50 THEN 'In Stock' WHEN quantity <> 0 THEN 'Low Stock'
         ELSE 'Out of Stock' END AS expected_status
FROM inventory_rows
WHERE quantity IS NOT NULL AND (status IS NULL OR status NOT IN ('On Order', expected_status))
