-- What each sound file says per measure and month: its last usable line.
SELECT file_id, feed, area_id, fetched_at, measure, date, value, cell
FROM {{feed_cells}}
WHERE date IS NOT NULL AND (feed <> 'hours' OR sex = 'Alls')
QUALIFY row_number() OVER (PARTITION BY file_id, measure, date ORDER BY line_no DESC) = 1
