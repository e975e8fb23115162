SELECT received_at::DATE AS received_on, count(*) AS n_records, count(*) FILTER (delay >= 75) AS n_late,
       max(delay) AS max_delay_days
FROM {{active_records}}
WHERE received_at IS NOT NULL
GROUP BY received_on
