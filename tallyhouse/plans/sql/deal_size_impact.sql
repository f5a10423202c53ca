-- uses: current_deals
SELECT deal_size, count(*) AS closed_deals, avg(100 * is_won::INTEGER) AS win_rate_pct,
    avg(amount) AS avg_amount, avg(days_to_close) AS avg_cycle_days
FROM current_deals WHERE is_closed GROUP BY deal_size
