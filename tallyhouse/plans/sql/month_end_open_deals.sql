-- uses: deal_versions
WITH versions AS (
    FROM deal_versions WHERE opportunity_id IS NOT NULL
), month_ends AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(export_date)), max(export_date)::TIMESTAMP, INTERVAL 1 MONTH
    ))) AS month_end
    FROM versions
), states AS (
    SELECT month_end, region, is_closed, amount, weighted_amount
    FROM month_ends JOIN versions ON export_date <= month_end
    QUALIFY row_number() OVER (
        PARTITION BY month_end, opportunity_id ORDER BY export_date DESC, row_id DESC
    ) = 1
)
SELECT month_end, region, count(*) AS open_deals, coalesce(sum(amount), 0) AS open_amount,
    coalesce(sum(weighted_amount), 0) AS weighted_amount
FROM states WHERE NOT is_closed GROUP BY month_end, region
