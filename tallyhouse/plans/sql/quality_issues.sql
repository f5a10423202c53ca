-- uses: staff_issues
SELECT file_name, issue, column_name, affected, CASE issue
    WHEN 'duplicates' THEN format('{} of {} rows repeat another row.', affected, n)
    ELSE format('Column ''{}'' has ' || CASE issue
        WHEN 'high_missing' THEN 'no value in {} of {} rows.'
        WHEN 'outliers' THEN 'an outlying value in {} of {} rows.'
        ELSE '{} distinct values in {} rows and may be an id.' END, column_name, affected, n)
    END AS message
FROM staff_issues
