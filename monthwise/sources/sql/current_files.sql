-- Each area's latest sound file of each feed.
SELECT *
FROM {{sound_files}}
QUALIFY row_number() OVER (PARTITION BY area_id, feed ORDER BY fetched_at DESC, file_id DESC) = 1
