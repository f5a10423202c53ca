-- uses: current_deals
SELECT region, count(*) AS deals, coalesce(sum(amount), 0) AS total_amount,
    avg(amount) AS avg_deal_size,
    coalesce(avg(100 * is_won::INTEGER) FILTER (is_closed), 0) AS win_rate_pct
FROM current_deals WHERE region IS NOT NULL GROUP BY region
