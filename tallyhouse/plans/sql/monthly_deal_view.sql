-- uses: current_deals
SELECT date_trunc('month', created_date)::DATE AS month, region, count(*) AS total_deals,
    sum(amount) AS total_value, sum(weighted_amount) AS weighted_value,
    CASE WHEN bool_or(is_closed) THEN 1::DOUBLE END AS close_rate,
    count(*) FILTER (is_closed) / count(*) AS closed_share
FROM current_deals WHERE NOT is_empty GROUP BY ALL
