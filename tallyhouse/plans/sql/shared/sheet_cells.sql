-- The cells of kept rows; number is a cell's plain decimal, or the median that fills it.
-- uses: sheet_copies
WITH cells AS (
    SELECT workbook, sheet, row_no, unnest(names) AS column_name, unnest(fitted) AS raw
    FROM sheet_copies WHERE NOT is_empty
), parsed AS (
    SELECT *, $decimal(raw) AS given FROM cells
), described AS (
    SELECT *, count(raw) OVER w = count(given) OVER w AS is_numeric, median(given) OVER w AS middle
    FROM parsed WINDOW w AS (PARTITION BY workbook, sheet, column_name)
)
SELECT *, coalesce(given, CASE WHEN is_numeric THEN middle END) AS number FROM described
