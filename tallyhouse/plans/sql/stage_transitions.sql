WITH stays AS (
    FROM opportunity_rows WHERE opportunity_id IS NOT NULL AND stage IS NOT NULL
    QUALIFY stage IS DISTINCT FROM
        lag(stage) OVER (PARTITION BY opportunity_id ORDER BY export_date, row_id)
), moves AS (
    SELECT opportunity_id, stage AS from_stage, lead(stage) OVER w AS to_stage,
        lead(export_date) OVER w - export_date AS days
    FROM stays WINDOW w AS (PARTITION BY opportunity_id ORDER BY export_date, row_id)
)
SELECT from_stage, to_stage, count(*) AS moves, count(DISTINCT opportunity_id) AS deals,
    avg(days) AS avg_days_in_stage
FROM moves WHERE to_stage IS NOT NULL GROUP BY ALL
