-- uses: sheet_cells
SELECT workbook, sheet, row_no, column_name,
    regexp_replace(lower(sheet), '[^a-z0-9]', '_', 'g') AS table_name,
    CASE WHEN is_numeric THEN number END AS number_value,
    CASE WHEN NOT is_numeric THEN coalesce(raw, 'Unknown') END AS text_value
FROM sheet_cells
