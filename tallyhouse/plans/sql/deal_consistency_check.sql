-- uses: deal_versions
FROM (
    SELECT row_id, unnest([
        CASE WHEN is_won AND probability <> 100 THEN 'won_probability' END,
        CASE WHEN is_won AND abs(actual_revenue - amount) > 0.005 THEN 'won_revenue' END,
        CASE WHEN stage = 'Closed Lost' AND probability <> 0 THEN 'lost_probability' END,
        CASE WHEN NOT is_won AND actual_revenue <> 0 THEN 'unearned_revenue' END,
        CASE WHEN probability < 0 OR probability > 100 THEN 'probability_range' END,
        CASE WHEN close_date < created_date THEN 'close_before_created' END
    ]) AS rule, opportunity_id
    FROM deal_versions
)
WHERE rule IS NOT NULL
