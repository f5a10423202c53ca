-- uses: batch_scores
WITH batches AS (
    SELECT source_file, records, quality_score, quality_score >= 95 AS loaded
    FROM batch_scores WHERE entity = 'feedback'
), staying AS (
    SELECT source_file FROM feedback_rows JOIN batches USING (source_file) WHERE loaded
    QUALIFY feedback_id IS NULL
        OR row_number() OVER (PARTITION BY feedback_id ORDER BY export_date DESC, row_id DESC) = 1
)
SELECT *, (SELECT count(*) FROM staying WHERE source_file = batches.source_file) AS records_current
FROM batches
