-- uses: current_forms
SELECT count(*) AS forms, avg(rating) AS avg_rating, count(*) FILTER (has_comment) AS with_comment,
    avg(100 * has_comment::INTEGER) AS comment_pct,
    avg(100 * responded::INTEGER) AS response_rate_pct,
    avg(response_days) FILTER (responded) AS avg_response_days,
    count(*) FILTER (responded_within_2days) AS within_2days,
    avg(100 * responded_within_2days::INTEGER) AS within_2days_pct
FROM current_forms
