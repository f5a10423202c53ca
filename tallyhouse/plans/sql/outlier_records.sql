-- uses: judged_numbers
SELECT row_id, column_name, item_id, value, by_iqr, by_zscore
FROM judged_numbers JOIN inventory_rows USING (row_id)
WHERE entity = 'inventory' AND (by_iqr OR by_zscore)
