-- uses: sheet_cells
SELECT product, sum(quantity) AS total_sold, avg(unit_price) AS avg_price
FROM (
    SELECT coalesce(max(raw) FILTER (column_name = 'product'), 'Unknown') AS product,
        max(number) FILTER (column_name = 'quantity') AS quantity,
        max(number) FILTER (column_name = 'unit_price') AS unit_price
    FROM sheet_cells WHERE lower(sheet) = 'sales' GROUP BY workbook, sheet, row_no
)
GROUP BY product
