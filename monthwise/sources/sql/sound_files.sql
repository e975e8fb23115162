-- The feed files whose header has their feed's field count.
SELECT file_id, feed, area_id, fetched_at
FROM {{file_lines}} JOIN {{feed_layouts}} USING (feed)
WHERE is_header AND len(fields) = n_fields
