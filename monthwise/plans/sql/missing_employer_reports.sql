WITH reports AS (
    SELECT employer_id, date, count(DISTINCT member_id) FILTER (is_active) AS n_members
    FROM {{labelled_records}}
    WHERE employer_id IS NOT NULL AND date <= '2025-08-01'
    GROUP BY employer_id, date
)
SELECT employer_id, months.date,
       max(n_members) FILTER (reports.date = months.date - INTERVAL 1 MONTH) AS n_members_before,
       min(reports.date) FILTER (reports.date > months.date) AS resumed
FROM {{mature_months}} AS months JOIN reports ON reports.date >= months.date - INTERVAL 3 MONTH
GROUP BY employer_id, months.date
HAVING count(*) FILTER (reports.date < months.date) = 3 AND count(*) FILTER (reports.date = months.date) = 0
