-- uses: current_forms
SELECT sentiment, count(*) AS forms, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM current_forms GROUP BY sentiment
