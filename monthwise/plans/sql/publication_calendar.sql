SELECT date, count(DISTINCT member_id) AS n_members, (DATE '2025-08-15' - date)::INT AS age_days,
       CASE WHEN age_days < 0 THEN 'future'
            WHEN age_days < 75 THEN 'held_back'
            WHEN year(date) >= 2020 THEN 'published'
            ELSE 'expired' END AS status
FROM {{active_records}}
GROUP BY date
