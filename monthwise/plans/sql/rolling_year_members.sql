WITH standing AS (
    SELECT months.date, member_id, count(DISTINCT active.date) AS n_months
    FROM {{mature_months}} AS months
    LEFT JOIN {{active_records}} AS active ON active.date BETWEEN months.date - INTERVAL 11 MONTH AND months.date
    GROUP BY months.date, member_id
)
SELECT date, count(member_id) AS n_any, count(*) FILTER (n_months = 12) AS n_all FROM standing GROUP BY date
