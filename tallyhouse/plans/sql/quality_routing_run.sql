-- uses: raw_deals
WITH numbers AS (
    SELECT source_file, unnest([1, 2, 3]) AS column_no,
        unnest([amount, probability, actual_revenue]) AS value
    FROM raw_deals
), fenced AS (
    SELECT *, quantile_cont(value, 0.25) OVER w AS q1, quantile_cont(value, 0.75) OVER w AS q3
    FROM numbers WINDOW w AS (PARTITION BY source_file, column_no)
), outlying AS (
    SELECT source_file,
        count(*) FILTER (value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS outliers
    FROM fenced GROUP BY ALL
), records AS (
    SELECT source_file, [
        opportunity_id, name, customer, product, amount::TEXT, probability::TEXT, stage, region,
        sales_rep, created_date, close_date, actual_revenue::TEXT, notes, last_modified
    ] AS cells
    FROM raw_deals
), counted AS (
    SELECT source_file, count(*) AS n, sum(14 - list_count(cells)) AS missing,
        10000 * (count(*) - count(DISTINCT cells)) AS repeats
    FROM records GROUP BY ALL
), scaled AS (
    SELECT *, 140 * n AS tenth,
        (10000 - least(1500, $half_even(repeats, n)) - least(1000, 10 * outliers)) * 14 * n
            - least(2000 * 14 * n, 10000 * missing) AS points
    FROM counted JOIN outlying USING (source_file)
)
SELECT source_file, n AS records, $half_even(points, tenth) / 10 AS quality_score,
    CASE WHEN quality_score > 95 THEN 'good' WHEN quality_score > 80 THEN 'clean' ELSE 'alert' END
        AS route
FROM scaled
