WITH observations AS {{file_observations}},
pairs AS (
    SELECT area_id, file_id,
           lag(file_id) OVER (PARTITION BY area_id, feed ORDER BY fetched_at, file_id) AS previous_file_id
    FROM {{sound_files}}
    QUALIFY previous_file_id IS NOT NULL
), earlier AS (
    SELECT pairs.*, measure, date, value AS old_value, true AS in_earlier
    FROM pairs JOIN observations ON observations.file_id = pairs.previous_file_id
), later AS (
    SELECT pairs.*, measure, date, value AS new_value, true AS in_later
    FROM pairs JOIN observations ON observations.file_id = pairs.file_id
)
SELECT area_id, file_id, previous_file_id, measure, date,
       CASE WHEN in_earlier IS NULL THEN 'added' WHEN in_later IS NULL THEN 'removed' ELSE 'revised' END AS change,
       old_value, new_value
FROM earlier FULL JOIN later USING (area_id, file_id, previous_file_id, measure, date)
WHERE change <> 'revised' OR old_value IS DISTINCT FROM new_value
