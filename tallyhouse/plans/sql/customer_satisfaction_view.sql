-- uses: current_forms
SELECT date_trunc('month', submitted_date)::DATE AS month, feedback_type, avg(rating) AS avg_rating,
    count(*) AS total_feedback, count(*) FILTER (rating >= 4) AS positive_count,
    avg(response_days) AS avg_response_days
FROM current_forms GROUP BY ALL
