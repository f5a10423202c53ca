WITH entries AS (
    SELECT *, entry_no = max(entry_no) OVER (PARTITION BY run_id, step) AS is_last_of_step,
        max(logged_at) OVER () AS log_end
    FROM (SELECT DISTINCT * FROM run_log)
)
SELECT run_id,
    coalesce(
        arg_max(status, entry_no) FILTER (step = 'run' AND status IN ('COMPLETED', 'FAILED')),
        if(max(logged_at) < max(log_end) - INTERVAL 30 MINUTE, 'STALLED', 'RUNNING')
    ) AS outcome,
    max(logged_at) AS last_seen,
    count(*) FILTER (step <> 'run' AND status = 'FAILED') AS failed_attempts,
    arg_min(step, entry_no)
        FILTER (step <> 'run' AND is_last_of_step AND status IN ('STARTED', 'FAILED'))
        AS resume_step
FROM entries GROUP BY run_id
