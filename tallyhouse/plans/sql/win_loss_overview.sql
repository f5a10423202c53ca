-- uses: current_deals
SELECT count(*) FILTER (is_won) AS won_deals, count(*) FILTER (NOT is_won) AS lost_deals,
    coalesce(avg(100 * is_won::INTEGER), 0) AS win_rate_pct,
    avg(amount) FILTER (is_won) AS avg_won_amount,
    avg(amount) FILTER (NOT is_won) AS avg_lost_amount,
    avg(days_to_close) AS avg_cycle_days
FROM current_deals WHERE is_closed
