-- uses: raw_deals
SELECT min(row_id) AS row_id, arg_min(source_file, row_id) AS source_file, opportunity_id,
    count(*) AS copies
FROM raw_deals WHERE NOT is_empty
GROUP BY opportunity_id, name, customer, product, amount, probability, stage, region, sales_rep,
    created_date, close_date, actual_revenue, notes, last_modified
