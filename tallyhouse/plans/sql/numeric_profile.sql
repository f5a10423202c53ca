-- uses: judged_numbers
SELECT entity, column_name, count(*) - count(value) AS missing, min(value) AS min_value,
    max(value) AS max_value, mean, std, q1, q3,
    count(*) FILTER (by_iqr) AS outliers_iqr, count(*) FILTER (by_zscore) AS outliers_zscore
FROM judged_numbers GROUP BY ALL
