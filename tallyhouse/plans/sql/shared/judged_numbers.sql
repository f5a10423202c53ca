-- Every numeric cell beside the statistics of its column.
-- uses: number_cells
SELECT *,
    value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1) AS by_iqr,
    std > 0 AND abs(value - mean) > 3 * std AS by_zscore
FROM number_cells JOIN (
    SELECT entity, column_name, avg(value) AS mean, coalesce(stddev_samp(value), 0) AS std,
        quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
    FROM number_cells GROUP BY ALL
) USING (entity, column_name)
