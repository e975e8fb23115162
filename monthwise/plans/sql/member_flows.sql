WITH standing AS (
    SELECT months.date, member_id,
           bool_or(active.date = months.date) AS this_month,
           bool_or(active.date = months.date - INTERVAL 1 MONTH) AS last_month,
           bool_or(active.date < months.date) AS ever_before
    FROM {{mature_months}} AS months LEFT JOIN {{active_records}} AS active ON active.date <= months.date
    GROUP BY months.date, member_id
)
SELECT date,
       count(*) FILTER (this_month) AS n_members,
       count(*) FILTER (this_month AND NOT ever_before) AS n_new,
       count(*) FILTER (this_month AND ever_before AND NOT last_month) AS n_returned,
       count(*) FILTER (last_month AND NOT this_month) AS n_left
FROM standing
GROUP BY date
