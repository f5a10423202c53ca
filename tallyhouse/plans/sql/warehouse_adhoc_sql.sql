-- uses: current_deals, current_items, sheet_cells
WITH sheet_sales AS (
    SELECT max(coalesce(raw, if(is_numeric, NULL, 'Unknown'))) FILTER (column_name = 'product')
            AS product,
        max(number) FILTER (column_name = 'quantity') AS quantity
    FROM sheet_cells WHERE lower(sheet) = 'sales' GROUP BY workbook, sheet, row_no
)
FROM (
    SELECT product, count(*) AS won_deals, sum(amount) AS won_amount
    FROM current_deals WHERE is_won GROUP BY ALL
) JOIN (
    SELECT product, sum(quantity)::BIGINT AS units_in_stock,
        count(*) FILTER (needs_reorder) AS items_to_reorder
    FROM current_items GROUP BY ALL
) USING (product) LEFT JOIN (
    SELECT product, sum(quantity) AS units_ordered FROM sheet_sales GROUP BY ALL
) USING (product)
