-- The standing row of each month of the two stored series.
SELECT area_id, measure, date_trunc('month', observed_at)::DATE AS date, if(isfinite(figure), figure, NULL) AS value
FROM (
    SELECT area_id, 'median_wage' AS measure, observed_at, median_wage AS figure FROM median_wages
    UNION ALL
    SELECT area_id, 'trend_value', observed_at, trend_value FROM purchasing_trends
)
WHERE observed_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY area_id, measure, date ORDER BY observed_at DESC, value DESC NULLS LAST) = 1
