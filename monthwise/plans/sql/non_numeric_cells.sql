SELECT measure, cell, count(*) AS n_cells, count(DISTINCT area_id) AS n_areas
FROM {{file_observations}}
WHERE value IS NULL AND file_id IN (SELECT file_id FROM {{current_files}})
GROUP BY measure, cell
