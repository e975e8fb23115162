-- Every non-empty line of every feed file, split into fields.
WITH split AS (
    SELECT *, string_split(replace(regexp_replace(csv_text, '^\x{FEFF}', ''), e'\r\n', e'\n'), e'\n') AS lines
    FROM feed_files
), numbered AS (
    SELECT file_id, feed, area_id, fetched_at,
           generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line_text
    FROM split
)
SELECT *,
       line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
       list_transform(
           regexp_extract_all(';' || line_text, '; *("(?:[^"]|"")*"?[^;]*|[^;]*)', 1),
           lambda f: trim(if(f LIKE '"%', replace(regexp_replace(f[2:], '" *$', ''), '""', '"'), f), ' ')
       ) AS fields
FROM numbered
WHERE line_text <> ''
