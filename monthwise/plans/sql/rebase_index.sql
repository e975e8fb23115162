SELECT area_id, measure, date,
       first_value(date) OVER in_order AS base_date,
       first_value(value) OVER in_order AS base_value,
       value / nullif(base_value, 0) * 100 AS index_value
FROM {{feed_series_table}}
WHERE date >= '2020-01-01'
WINDOW in_order AS (PARTITION BY area_id, measure ORDER BY date)
