WITH entries AS (
    SELECT *, lead(status) OVER w AS ending,
        (epoch_us(lead(logged_at) OVER w) - epoch_us(logged_at)) / 1e6 AS duration,
        count(*) FILTER (status = 'STARTED') OVER w AS attempt_no
    FROM (SELECT DISTINCT * FROM run_log) WINDOW w AS (PARTITION BY run_id, step ORDER BY entry_no)
)
SELECT step, strftime(logged_at, '%Y-%m') AS month, count(*) AS attempts,
    count(*) FILTER (attempt_no > 1) AS retries, count(*) FILTER (ending = 'FAILED') AS failed,
    count(*) FILTER (ending IS NULL OR ending NOT IN ('COMPLETED', 'FAILED')) AS unfinished,
    avg(duration) FILTER (ending = 'COMPLETED') AS avg_seconds,
    median(duration) FILTER (ending = 'COMPLETED') AS median_seconds,
    count(*) FILTER (ending IN ('COMPLETED', 'FAILED') AND duration > 1800) AS over_limit
FROM entries WHERE status = 'STARTED' GROUP BY ALL
