-- uses: current_deals
SELECT row_id, opportunity_id, name, customer, product, amount, probability, stage, region,
    sales_rep, date_trunc('second', created_date) AS created_date,
    date_trunc('second', close_date) AS close_date, actual_revenue, notes, weighted_amount,
    days_to_close, deal_size, high_value, created_month, created_year
FROM current_deals WHERE NOT is_empty
