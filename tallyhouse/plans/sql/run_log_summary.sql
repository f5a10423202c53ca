SELECT run_id, min(logged_at) AS started_at, max(logged_at) AS ended_at,
    (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_seconds, count(*) AS total_steps,
    count(*) FILTER (status = 'COMPLETED') AS steps_completed,
    count(*) FILTER (status = 'FAILED') AS steps_failed,
    100 * steps_completed / total_steps AS success_rate,
    100 * steps_completed / nullif(steps_completed + steps_failed, 0) AS finished_success_pct
FROM (SELECT DISTINCT * FROM run_log) GROUP BY run_id
