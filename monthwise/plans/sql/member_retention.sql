WITH active AS (SELECT DISTINCT member_id, date FROM {{active_records}}),
cohorts AS (
    SELECT member_id, min(date) AS cohort_date FROM active GROUP BY member_id HAVING min(date) >= '2020-01-01'
), followed AS (
    SELECT cohort_date,
           CASE WHEN country = 'Ísland' THEN 'islenskt' WHEN country IS NULL THEN 'unknown' ELSE 'erlent' END AS citizenship,
           date_diff('month', cohort_date, months.date)::INTEGER AS months_since,
           active.date IS NOT NULL AS is_active,
           bool_and(active.date IS NOT NULL) OVER (PARTITION BY cohorts.member_id ORDER BY months.date) AS is_unbroken
    FROM cohorts
    JOIN {{mature_months}} AS months ON months.date >= cohort_date
    LEFT JOIN active ON active.member_id = cohorts.member_id AND active.date = months.date
    LEFT JOIN members ON members.member_id = cohorts.member_id
)
SELECT cohort_date, citizenship, months_since, count(*) AS n_cohort, count(*) FILTER (is_active) AS n_active,
       count(*) FILTER (is_unbroken) AS n_unbroken, n_active / n_cohort AS retention
FROM followed
GROUP BY cohort_date, citizenship, months_since
