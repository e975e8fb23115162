SELECT area_id, measure, date, value, file_id
FROM {{file_observations}}
QUALIFY row_number() OVER (PARTITION BY area_id, measure, date ORDER BY fetched_at DESC, file_id DESC) = 1
