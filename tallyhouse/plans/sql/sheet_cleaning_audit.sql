-- uses: sheet_headers, sheet_copies
WITH audited AS (
    SELECT workbook, sheet, sheet_headers.names AS column_names,
        coalesce(sum(copies), 0)::BIGINT AS rows_in,
        coalesce(sum(copies) FILTER (is_empty), 0)::BIGINT AS empty_rows,
        coalesce(sum(copies - 1) FILTER (NOT is_empty), 0)::BIGINT AS duplicate_rows,
        count(*) FILTER (NOT is_empty) AS rows_out,
        coalesce(sum(len(fitted) - list_count(fitted)) FILTER (NOT is_empty), 0)::BIGINT
            AS missing_cells
    FROM sheet_headers LEFT JOIN sheet_copies USING (workbook, sheet) GROUP BY ALL
)
SELECT workbook, sheet, column_names IS NOT NULL AS accepted, audited.* EXCLUDE (workbook, sheet)
FROM (SELECT DISTINCT workbook, sheet FROM sheet_rows) LEFT JOIN audited USING (workbook, sheet)
