WITH series AS (
    SELECT *, datediff('month', lag(date) OVER (PARTITION BY area_id, measure ORDER BY date), date) - 1 AS gap
    FROM (FROM {{feed_series_table}} UNION ALL BY NAME FROM {{stored_series}})
)
SELECT area_id, measure, min(date) AS first_date, max(date) AS last_date,
       count(*) AS n_months,
       count(*) - count(value) AS n_null,
       datediff('month', first_date, last_date) + 1 - n_months AS n_missing,
       coalesce(max(gap), 0)::INT AS longest_gap,
       datediff('month', last_date, DATE '2025-08-01')::INT AS months_behind
FROM series
GROUP BY area_id, measure
