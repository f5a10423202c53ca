-- uses: current_items
SELECT status, count(*) AS item_count, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM current_items WHERE status IS NOT NULL GROUP BY status
