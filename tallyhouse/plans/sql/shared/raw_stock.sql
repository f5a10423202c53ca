-- Landed stock counts with NaN as null.
SELECT * REPLACE ($number(unit_cost) AS unit_cost, $number(unit_price) AS unit_price)
FROM inventory_rows
