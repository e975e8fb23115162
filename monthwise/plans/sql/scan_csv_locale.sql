SELECT file_id, feed, date, sex, measure, value FROM {{feed_cells}}
