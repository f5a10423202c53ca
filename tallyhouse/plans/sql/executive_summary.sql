-- uses: current_deals, current_forms, current_items
SELECT unnest(['total_deal_value', 'weighted_deal_value', 'win_rate_pct']) AS metric,
    unnest([
        coalesce(sum(amount), 0),
        coalesce(sum(weighted_amount), 0),
        coalesce(avg(100 * is_won::INTEGER) FILTER (is_closed), 0)
    ]) AS value
FROM current_deals
UNION ALL
SELECT unnest(['avg_rating', 'response_rate_pct']),
    unnest([avg(rating), avg(100 * responded::INTEGER)])
FROM current_forms
UNION ALL
SELECT unnest(['total_inventory_value', 'items_needing_reorder', 'avg_margin_pct']),
    unnest([
        coalesce(sum(inventory_value), 0), count(*) FILTER (needs_reorder), avg(margin_percent)
    ])
FROM current_items
