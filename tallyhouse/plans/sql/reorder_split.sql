-- uses: current_items
SELECT unnest([true, false]) AS needs_reorder, unnest([needing, items - needing]) AS item_count
FROM (SELECT count(*) AS items, count(*) FILTER (needs_reorder) AS needing FROM current_items)
