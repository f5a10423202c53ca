-- uses: raw_deals
SELECT *,
    floor((epoch_us(close_date) - epoch_us(created_date)) / 86400e6)::BIGINT AS days_to_close,
    amount * probability / 100 AS weighted_amount,
    strftime(created_date, '%Y-%m') AS created_month,
    year(created_date)::INTEGER AS created_year,
    monthname(created_date) AS created_month_name,
    CASE WHEN amount < 50000 THEN 'Small' WHEN amount < 100000 THEN 'Medium'
         WHEN amount < 250000 THEN 'Large' WHEN amount >= 250000 THEN 'Enterprise'
         ELSE 'Unknown' END AS deal_size,
    (amount > 100000) IS TRUE AS high_value,
    stage = 'Closed Won' AS is_won,
    stage IN ('Closed Won', 'Closed Lost') AS is_closed
FROM (
    SELECT * REPLACE (
        $iso(created_date) AS created_date,
        $iso(close_date) AS close_date,
        $iso(last_modified) AS last_modified,
        $trim(customer) AS customer,
        $trim(product) AS product,
        coalesce($trim(notes), '') AS notes
    )
    FROM raw_deals
)
