-- uses: batch_scores, landed_rows
SELECT (SELECT count(DISTINCT source_file) FROM landed_rows) AS files_processed,
    count(*) AS total_quality_reports, avg(quality_score) AS average_quality_score
FROM batch_scores
