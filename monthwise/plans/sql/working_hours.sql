SELECT area_id, date, value / 10 AS hours
FROM {{feed_series_table}}
WHERE measure = 'hours_x10' AND date >= '2020-01-01'
