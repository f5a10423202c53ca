-- uses: current_forms
SELECT customer, date_trunc('week', submitted_date)::DATE AS week_start, count(*) AS forms,
    count(*) FILTER (rating <= 2) AS negative_forms,
    count(*) FILTER (rating <= 2 AND responded IS NOT TRUE) AS unanswered_negative,
    avg(rating) AS avg_rating
FROM (SELECT * REPLACE ($trim(customer) AS customer) FROM current_forms)
WHERE customer <> '' AND submitted_date IS NOT NULL GROUP BY ALL HAVING min(rating) <= 2
