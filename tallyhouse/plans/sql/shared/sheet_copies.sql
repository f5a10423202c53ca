-- The different data rows of accepted sheets, fitted to the header.
-- uses: sheet_headers
SELECT workbook, sheet, names, fitted, min(row_no) AS row_no, count(*) AS copies,
    list_count(fitted) = 0 AS is_empty
FROM (
    SELECT *, [cells[i] FOR i IN generate_series(1, len(names))] AS fitted
    FROM sheet_rows JOIN sheet_headers USING (workbook, sheet) WHERE row_no <> 1
)
GROUP BY workbook, sheet, names, fitted
