-- uses: current_deals, current_forms
SELECT customer, count(*) FILTER (is_deal) AS deals,
    coalesce(sum(amount) FILTER (is_won), 0) AS won_amount,
    coalesce(sum(amount) FILTER (NOT is_closed), 0) AS open_amount,
    count(*) FILTER (NOT is_deal) AS forms, count(*) FILTER (rating <= 2) AS negative_forms,
    avg(rating) AS avg_rating
FROM (
    SELECT customer, true AS is_deal, amount, is_won, is_closed FROM current_deals
    UNION ALL BY NAME
    SELECT $trim(customer) AS customer, false AS is_deal, rating FROM current_forms
)
WHERE customer <> '' GROUP BY customer
