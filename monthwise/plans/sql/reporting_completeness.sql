SELECT date, age_days, count(*) FILTER (delay <= age_days) AS n_reported, count(*) AS n_final,
       n_reported / n_final AS share
FROM (SELECT *, unnest([30, 45, 60, 75, 90, 120, 180, 365]) AS age_days FROM {{first_arrivals}})
WHERE date >= '2020-01-01' AND date + age_days <= '2025-08-15'
GROUP BY date, age_days
