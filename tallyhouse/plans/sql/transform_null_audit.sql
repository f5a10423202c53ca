-- uses: raw_deals, deal_versions
WITH raw_counts AS (
    SELECT source_file, count(*) AS rows_before,
        count(COLUMNS(* EXCLUDE (row_id, source_file, export_date, arrived_at, is_empty)))
    FROM raw_deals GROUP BY source_file
), enriched_counts AS (
    SELECT source_file, count(*) FILTER (NOT is_empty) AS rows_after, count(COLUMNS(
        * EXCLUDE (row_id, source_file, export_date, arrived_at, is_empty, is_won, is_closed)
    )) FILTER (NOT is_empty)
    FROM deal_versions GROUP BY source_file
), raw_columns AS (
    UNPIVOT raw_counts ON COLUMNS(* EXCLUDE (source_file, rows_before))
    INTO NAME column_name VALUE filled_before
), enriched_columns AS (
    UNPIVOT enriched_counts ON COLUMNS(* EXCLUDE (source_file, rows_after))
    INTO NAME column_name VALUE filled_after
)
SELECT source_file, column_name, filled_before IS NULL AS added,
    max(raw_columns.rows_before) OVER (PARTITION BY source_file) AS rows_before, rows_after,
    raw_columns.rows_before - filled_before AS nulls_before,
    rows_after - filled_after AS nulls_after
FROM enriched_columns LEFT JOIN raw_columns USING (source_file, column_name)
