-- uses: product_metrics
FROM product_metrics
