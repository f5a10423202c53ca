-- uses: current_deals
SELECT region, count(*) AS closed_deals, count(*) FILTER (is_won) AS won_deals,
    avg(100 * is_won::INTEGER) AS win_rate_pct,
    avg(days_to_close) FILTER (is_won) AS avg_days_to_close
FROM current_deals WHERE is_closed AND region IS NOT NULL GROUP BY region
