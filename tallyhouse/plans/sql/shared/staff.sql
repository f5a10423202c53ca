SELECT * REPLACE ($number(age) AS age) FROM staff_rows
