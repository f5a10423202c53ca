-- uses: current_forms
SELECT source, count(*) AS forms, avg(rating) FILTER (response_days <= 2) AS avg_rating_fast,
    avg(rating) FILTER (response_days > 2) AS avg_rating_slow,
    CASE WHEN min(rating) < max(rating) AND min(response_days) < max(response_days)
         THEN corr(response_days, rating) END AS correlation
FROM current_forms
WHERE responded AND source IS NOT NULL AND rating IS NOT NULL AND response_days IS NOT NULL
GROUP BY source
