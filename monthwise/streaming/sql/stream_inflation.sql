SELECT area_id, date, name, value, file_id
FROM {{inflation}} JOIN {{current_files}} USING (area_id)
WHERE feed = 'prices'
