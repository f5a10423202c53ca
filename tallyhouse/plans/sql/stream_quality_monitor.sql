-- uses: raw_stock
WITH filled AS (
    SELECT export_date, count(COLUMNS(* EXCLUDE (row_id, source_file, export_date, arrived_at)))
    FROM raw_stock GROUP BY export_date
), per_field AS (
    SELECT export_date, list_value(*COLUMNS(* EXCLUDE (export_date))) AS filled_cells FROM filled
), days AS (
    SELECT export_date, count(*) AS records, count(*) - count(DISTINCT (
        item_id, sku, product, category, quantity, status, location, reorder_point, unit_cost,
        unit_price, last_updated, supplier, lead_time_days
    )) AS duplicate_rows, count(*) FILTER (arrived_at::DATE > export_date + 1) AS late_rows
    FROM raw_stock GROUP BY export_date
)
SELECT export_date, records, (13 * records - list_sum(filled_cells))::BIGINT AS missing_cells,
    duplicate_rows, late_rows,
    5 * (records - list_min(filled_cells)) > records OR 20 * duplicate_rows > records AS breach
FROM days JOIN per_field USING (export_date)
