SELECT file_id, feed, 0 AS line_no,
       if(file_id IN (SELECT file_id FROM {{file_lines}}), 'bad_header', 'empty_file') AS reason,
       NULL::VARCHAR AS line_text
FROM feed_files ANTI JOIN {{sound_files}} USING (file_id)
UNION ALL
SELECT file_id, feed, line_no,
       CASE WHEN NOT fits THEN 'field_count'
            WHEN date IS NULL THEN 'bad_month'
            WHEN row_number() OVER (PARTITION BY file_id, fits, date, sex ORDER BY line_no DESC) > 1 THEN 'superseded'
       END AS reason,
       line_text
FROM {{data_lines}}
QUALIFY reason IS NOT NULL
