SELECT area_id, date, 'Slaki á vinnumarkaði' AS name, value
FROM {{feed_series_table}}
WHERE measure = 'slack' AND date >= '2020-01-01'
