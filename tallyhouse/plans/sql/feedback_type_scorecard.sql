-- uses: current_forms
SELECT feedback_type, count(*) AS forms, avg(rating) AS avg_rating,
    avg(100 * responded::INTEGER) AS response_rate_pct
FROM current_forms WHERE feedback_type IS NOT NULL GROUP BY feedback_type
