WITH arrivals AS (
    SELECT item_id, arrived_at::DATE AS load_date,
        row_number() OVER (ORDER BY export_date, row_id) AS version
    FROM inventory_rows
), compared AS (
    SELECT *, max(version) OVER (PARTITION BY item_id, load_date) AS best_of_day, (
        SELECT max(version) FROM arrivals AS earlier
        WHERE earlier.item_id = arrivals.item_id AND earlier.load_date < arrivals.load_date
    ) AS best_before
    FROM arrivals
), outcomes AS (
    SELECT load_date, CASE
        WHEN item_id IS NULL THEN 'inserted'
        WHEN version < best_of_day THEN 'superseded'
        WHEN best_before IS NULL THEN 'inserted'
        WHEN version > best_before THEN 'replaced'
        ELSE 'stale' END AS outcome
    FROM compared
)
SELECT load_date, count(*) AS received,
    count(*) FILTER (outcome = 'inserted') AS inserted,
    count(*) FILTER (outcome = 'replaced') AS replaced,
    count(*) FILTER (outcome = 'stale') AS stale,
    count(*) FILTER (outcome = 'superseded') AS superseded,
    (sum(count(*) FILTER (outcome = 'inserted')) OVER (ORDER BY load_date))::BIGINT AS rows_after
FROM outcomes GROUP BY load_date
