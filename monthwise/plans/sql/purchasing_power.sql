SELECT area_id, date, 'Kaupmáttarvísitala' AS name,
       value / nullif(first_value(value) OVER (PARTITION BY area_id ORDER BY date), 0) * 100 AS value
FROM {{stored_series}}
WHERE measure = 'trend_value' AND date >= '2020-01-01'
