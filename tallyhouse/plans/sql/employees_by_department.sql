-- uses: sheet_cells
SELECT department, count(*) AS employees, avg(salary) AS avg_salary
FROM (
    SELECT coalesce(max(raw) FILTER (column_name = 'department'), 'Unknown') AS department,
        max(number) FILTER (column_name = 'salary') AS salary
    FROM sheet_cells WHERE lower(sheet) = 'employees' GROUP BY workbook, sheet, row_no
)
GROUP BY department
