WITH series AS {{feed_series_table}}
SELECT s.area_id, s.measure, s.date, s.value,
       lag(s.date, 12) OVER in_order AS lag_date,
       lag(s.value, 12) OVER in_order AS lag_value,
       s.value / nullif(lag_value, 0) - 1 AS row_change,
       s.value / nullif(year_ago.value, 0) - 1 AS calendar_change
FROM series AS s
LEFT JOIN series AS year_ago
    ON year_ago.area_id = s.area_id AND year_ago.measure = s.measure AND year_ago.date = s.date - INTERVAL 1 YEAR
WINDOW in_order AS (PARTITION BY s.area_id, s.measure ORDER BY s.date)
QUALIFY s.date >= '2020-01-01'
