-- uses: staff_columns, staff_files
SELECT file_name, 'high_missing' AS issue, column_name, missing AS affected, n
FROM staff_columns WHERE 5 * missing > n
UNION ALL
SELECT file_name, 'duplicates', NULL, duplicate_rows, n FROM staff_files WHERE duplicate_rows > 0
UNION ALL
SELECT file_name, 'outliers', column_name, outliers, n FROM staff_columns WHERE outliers > 0
UNION ALL
SELECT file_name, 'id_like', column_name, distinct_values, n
FROM staff_columns WHERE 10 * distinct_values > 9 * n
