-- uses: staff_files
SELECT file_name, 5 * worst_column <= n AS missing_ok, repeat_hundredths <= 500 AS duplicates_ok,
    outliers <= 50 AS outliers_ok, quality_score >= 80 AS score_ok,
    if(missing_ok AND duplicates_ok AND outliers_ok AND score_ok, 'pass', 'warn') AS verdict
FROM staff_files
