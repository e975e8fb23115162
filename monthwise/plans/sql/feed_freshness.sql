SELECT files.area_id, files.feed, count(*) AS n_downloads,
       count(*) FILTER (files.file_id NOT IN (SELECT file_id FROM {{sound_files}})) AS n_rejected,
       in_use.file_id, (DATE '2025-08-15' - in_use.fetched_at::DATE)::INT AS age_days,
       last(files.file_id ORDER BY files.fetched_at, files.file_id) IS DISTINCT FROM in_use.file_id AS newest_rejected
FROM feed_files AS files LEFT JOIN {{current_files}} AS in_use USING (area_id, feed)
GROUP BY files.area_id, files.feed, in_use.file_id, in_use.fetched_at
