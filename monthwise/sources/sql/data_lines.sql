-- The data lines of sound files, dated where they name a valid month.
WITH lines AS (
    SELECT *,
           len(fields) = n_fields AS fits,
           if(feed = 'hours', fields[2], NULL) AS sex,
           if(feed = 'stays', fields[1], fields[1][1:4]) AS year_text,
           if(feed = 'stays',
              list_position(['Janúar', 'Febrúar', 'Mars', 'Apríl', 'Maí', 'Júní', 'Júlí', 'Ágúst', 'September',
                             'Október', 'Nóvember', 'Desember'], fields[2])::VARCHAR,
              fields[1][6:7]) AS month_text
    FROM {{file_lines}} JOIN {{feed_layouts}} USING (feed)
    QUALIFY bool_or(is_header AND fits) OVER (PARTITION BY file_id) AND NOT is_header
)
SELECT *,
       CASE WHEN regexp_full_match(year_text, '[0-9]{4}') AND regexp_full_match(month_text, '0?[1-9]|1[0-2]')
            THEN make_date(year_text::INT, month_text::INT, 1) END AS date
FROM lines
