-- uses: raw_stock
WITH kept AS (
    SELECT min(row_id) AS row_id, * EXCLUDE (row_id, source_file, export_date, arrived_at)
    FROM raw_stock
    WHERE coalesce(item_id, sku, product, category, status, location, last_updated, supplier)
            IS NOT NULL
        OR coalesce(quantity, reorder_point, unit_cost, unit_price, lead_time_days) IS NOT NULL
    GROUP BY ALL
)
SELECT row_id,
    coalesce(item_id, 'Unknown') AS item_id,
    coalesce(sku, 'Unknown') AS sku,
    coalesce(product, 'Unknown') AS product,
    coalesce(category, 'Unknown') AS category,
    coalesce(quantity, median(quantity) OVER ()) AS quantity,
    coalesce(status, 'Unknown') AS status,
    coalesce(location, 'Unknown') AS location,
    coalesce(reorder_point, median(reorder_point) OVER ()) AS reorder_point,
    coalesce(unit_cost, median(unit_cost) OVER ()) AS unit_cost,
    coalesce(unit_price, median(unit_price) OVER ()) AS unit_price,
    coalesce(last_updated, 'Unknown') AS last_updated,
    coalesce(supplier, 'Unknown') AS supplier,
    coalesce(lead_time_days, median(lead_time_days) OVER ()) AS lead_time_days
FROM kept
