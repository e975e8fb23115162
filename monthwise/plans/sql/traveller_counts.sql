SELECT area_id, date, if(measure = 'n_domestic', 'Íslendingar', 'Útlendingar') AS name, value
FROM {{feed_series_table}}
WHERE measure IN ('n_domestic', 'n_foreign') AND date >= '2020-01-01'
