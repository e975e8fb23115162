SELECT area_id, year(date)::INT AS year, count(*) AS n_months,
       sum(n_domestic + n_foreign) AS travellers,
       sum(stays) AS stays,
       sum(stays) / nullif(travellers, 0) AS stays_per_traveller,
       first(date ORDER BY stays DESC, date) AS peak_date
FROM {{area_month_panel}}
WHERE date >= '2020-01-01' AND n_domestic + n_foreign + stays IS NOT NULL
GROUP BY area_id, year
