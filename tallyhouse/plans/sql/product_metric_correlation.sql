-- uses: product_metrics
WITH figures AS (
    SELECT product,
        unnest(['total_revenue', 'units_sold', 'inventory_value', 'quantity', 'margin_percent'])
            AS metric,
        unnest([total_revenue, units_sold, inventory_value, quantity, margin_percent]) AS value
    FROM product_metrics
)
SELECT a.metric AS metric_a, b.metric AS metric_b,
    CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
         THEN corr(a.value, b.value) END AS correlation
FROM figures AS a JOIN figures AS b USING (product) GROUP BY ALL
