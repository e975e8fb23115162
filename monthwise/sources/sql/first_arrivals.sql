-- The delay after which each member was first reported for each month.
SELECT member_id, date, min(delay) AS delay FROM {{active_records}} WHERE received_at IS NOT NULL GROUP BY ALL
