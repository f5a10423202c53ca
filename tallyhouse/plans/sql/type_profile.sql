WITH headers AS (
    SELECT workbook, sheet, generate_subscripts(cells, 1)::INTEGER AS column_no,
        unnest(cells) AS header
    FROM sheet_rows WHERE row_no = 1
), below AS (
    SELECT headers.*, row_no, cells[column_no] AS cell
    FROM headers LEFT JOIN (FROM sheet_rows WHERE row_no <> 1) USING (workbook, sheet)
), classified AS (
    SELECT workbook, sheet, column_no, header, list_sort(list_distinct(list(CASE
        WHEN row_no IS NULL THEN NULL
        WHEN cell IS NULL THEN 'null'
        WHEN $decimal(cell) IS NOT NULL THEN if(contains(cell, '.'), 'float', 'integer')
        WHEN lower(cell) IN ('true', 'false') THEN 'boolean'
        WHEN $iso(cell) IS NOT NULL THEN 'date'
        ELSE 'string' END))) AS value_types
    FROM below GROUP BY ALL
)
SELECT * EXCLUDE (present),
    CASE WHEN present = [] THEN 'null' WHEN len(present) = 1 THEN present[1]
         WHEN present = ['float', 'integer'] THEN 'float' ELSE 'string' END AS inferred_type,
    len(value_types) > 2 AS mixed
FROM (SELECT *, [kind FOR kind IN value_types IF kind <> 'null'] AS present FROM classified)
