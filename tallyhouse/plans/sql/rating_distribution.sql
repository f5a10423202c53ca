-- uses: current_forms
SELECT rating, count(*) AS forms FROM current_forms WHERE rating IS NOT NULL GROUP BY rating
