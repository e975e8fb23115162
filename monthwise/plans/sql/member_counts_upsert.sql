WITH first_loads AS (
    SELECT member_id, date,
           min(CASE WHEN received_at >= '2025-07-01' THEN 3 WHEN received_at >= '2025-06-01' THEN 2 ELSE 1 END) AS load
    FROM {{active_records}}
    GROUP BY member_id, date
)
SELECT date, count(*) AS n_members, count(*) FILTER (load > 1) AS n_added, max(load) AS last_load
FROM first_loads
GROUP BY date
