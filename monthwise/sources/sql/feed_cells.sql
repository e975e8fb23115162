-- The figures of the data lines that have their file's field count.
WITH cells AS (
    SELECT file_id, feed, area_id, fetched_at, line_no, date, sex,
           unnest(measures) AS measure, unnest(fields[n_labels + 1:]) AS cell
    FROM {{data_lines}}
    WHERE fits
)
SELECT *,
       if(feed = 'stays', cell, replace(replace(cell, '.', ''), ',', '.')) AS plain,
       CASE WHEN regexp_full_match(plain, '-?[0-9]+(\.[0-9]+)?') THEN plain::DOUBLE END AS value
FROM cells
