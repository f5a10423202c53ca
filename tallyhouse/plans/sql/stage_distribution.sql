-- uses: current_deals
SELECT stage, count(*) AS deals, 100 * count(*) / sum(count(*)) OVER () AS share_pct,
    coalesce(sum(amount), 0) AS total_amount, coalesce(sum(weighted_amount), 0) AS weighted_amount
FROM current_deals WHERE stage IS NOT NULL GROUP BY stage
