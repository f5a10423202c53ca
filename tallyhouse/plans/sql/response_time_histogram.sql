-- uses: current_forms
WITH answered AS (
    SELECT response_days AS days FROM current_forms WHERE responded AND response_days IS NOT NULL
), span AS (
    SELECT if(min(days) = max(days), 0.5, 0) AS widening,
        min(days) - widening AS lo, max(days) + widening AS hi, unnest(range(1, 11)) AS bin
    FROM answered
), bins AS (
    SELECT bin::INTEGER AS bin, lo + (bin - 1) * (hi - lo) / 10 AS bin_start,
        lo + bin * (hi - lo) / 10 AS bin_end
    FROM span WHERE lo IS NOT NULL
)
SELECT bins.*, count(days) AS forms
FROM bins LEFT JOIN answered ON days >= bin_start AND (days < bin_end OR bin = 10)
GROUP BY ALL
