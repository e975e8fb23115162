SELECT date, age_band, count(DISTINCT member_id) AS n_members, date <= '2025-06-01' AS is_mature
FROM {{active_records}}
WHERE date BETWEEN '2020-01-01' AND '2025-08-01'
GROUP BY date, age_band
