SELECT area_id, date, 'Gistinætur' AS name, value
FROM {{feed_series_table}}
WHERE measure = 'stays' AND date >= '2020-01-01' AND value IS NOT NULL
