-- uses: current_deals
SELECT created_month AS report_date, region, count(*) AS total_opportunities,
    sum(amount) AS total_amount, sum(weighted_amount) AS weighted_amount,
    sum(CASE WHEN is_won THEN actual_revenue ELSE 0 END) AS won_amount,
    sum(CASE WHEN is_closed AND NOT is_won THEN amount ELSE 0 END) AS lost_amount,
    CASE WHEN bool_or(is_closed) THEN 1::DOUBLE END AS win_rate,
    avg(100 * is_won::INTEGER) FILTER (is_closed) AS win_rate_pct,
    avg(amount) AS avg_deal_size
FROM current_deals WHERE NOT is_empty GROUP BY created_month, region
