-- uses: current_deals
SELECT (row_number() OVER (ORDER BY total_amount DESC, region))::INTEGER AS place, *
FROM (
    SELECT region, coalesce(sum(amount), 0) AS total_amount
    FROM current_deals WHERE region IS NOT NULL GROUP BY region
)
QUALIFY place <= 3
