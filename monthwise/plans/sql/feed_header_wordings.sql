SELECT feed, field, wording, count(*) AS n_files, max(fetched_at)::DATE AS last_seen
FROM (
    SELECT feed, fetched_at, unnest(names) AS field, unnest(fields) AS wording
    FROM {{file_lines}} JOIN {{feed_layouts}} USING (feed)
    WHERE is_header AND len(fields) = n_fields
)
GROUP BY feed, field, wording
