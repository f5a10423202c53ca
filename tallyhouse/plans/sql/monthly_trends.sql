-- uses: current_deals
SELECT created_month AS month, count(opportunity_id) AS deals,
    coalesce(sum(amount), 0) AS total_amount, coalesce(sum(weighted_amount), 0) AS weighted_amount,
    coalesce(sum(amount) FILTER (is_won), 0) AS won_amount
FROM current_deals WHERE created_date IS NOT NULL GROUP BY created_month
