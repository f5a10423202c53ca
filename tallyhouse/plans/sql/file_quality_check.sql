-- uses: staff_files, staff_issues
SELECT file_name, n AS total_rows, missing_cells, duplicate_rows, outliers,
    (SELECT count(*) FROM staff_issues WHERE file_name = staff_files.file_name) AS issue_count,
    quality_score
FROM staff_files
