SELECT member_id, count(DISTINCT date) AS n_months, min(date) AS first_date, max(date) AS last_date
FROM {{active_records}} ANTI JOIN members USING (member_id)
GROUP BY member_id
