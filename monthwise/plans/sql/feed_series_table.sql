SELECT area_id, measure, date, value, file_id
FROM {{file_observations}}
WHERE file_id IN (SELECT file_id FROM {{current_files}})
