SELECT *,
    CASE WHEN rating IS NULL THEN 'Unknown' WHEN rating < 3 THEN 'Negative'
         WHEN rating > 3 THEN 'Positive' ELSE 'Neutral' END AS sentiment,
    (response_days <= 2) IS TRUE AS responded_within_2days,
    strftime(submitted_date, '%Y-%m') AS submitted_month
FROM (
    SELECT * REPLACE (
        $iso(submitted_date) AS submitted_date,
        $decimal(response_days) AS response_days,
        coalesce($trim(comment), '') AS comment
    ), (feedback_rows.comment <> '') IS TRUE AS has_comment
    FROM feedback_rows
)
