-- Landed deals with NaN as null, and whether a row has no value at all.
SELECT *, coalesce(
    opportunity_id, name, customer, product, amount::TEXT, probability::TEXT, stage, region,
    sales_rep, created_date, close_date, actual_revenue::TEXT, notes, last_modified
) IS NULL AS is_empty
FROM (
    SELECT * REPLACE ($number(amount) AS amount, $number(actual_revenue) AS actual_revenue)
    FROM opportunity_rows
)
