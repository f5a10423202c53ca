-- The accepted sheets with their standardised column names.
FROM (
    SELECT workbook, sheet,
        [trim(regexp_replace(lower(cell), '[^a-z0-9]', '_', 'g'), '_') FOR cell IN cells] AS names
    FROM sheet_rows WHERE row_no = 1
)
WHERE len(names) > 0 AND len(list_distinct(names)) = len(names) AND NOT list_contains(names, '')
