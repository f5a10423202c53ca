-- uses: item_versions
WITH counts AS (
    FROM item_versions
    WHERE item_id IS NOT NULL AND quantity IS NOT NULL AND last_updated IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY item_id, last_updated)
), steps AS (
    SELECT *, lag(quantity::DOUBLE) OVER w AS earlier,
        (epoch_us(last_updated) - epoch_us(lag(last_updated) OVER w)) / 86400e6 AS days
    FROM counts WINDOW w AS (PARTITION BY item_id ORDER BY last_updated)
), latest AS (
    SELECT item_id, last_updated, quantity, reorder_point, lead_time_days,
        median((earlier - quantity) / days) FILTER (earlier > 0 AND quantity <= earlier) OVER w
            AS use_per_day
    FROM steps WINDOW w AS (PARTITION BY item_id)
    QUALIFY last_updated = max(last_updated) OVER w
)
SELECT *,
    if(quantity <= reorder_point, 0, (quantity::DOUBLE - reorder_point) / nullif(use_per_day, 0))
        AS days_to_reorder,
    if(quantity <= 0, 0, quantity / nullif(use_per_day, 0)) AS days_left,
    (days_left <= lead_time_days) IS TRUE AS order_now
FROM latest
