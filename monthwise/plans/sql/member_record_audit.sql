WITH records AS (
    SELECT *, count(DISTINCT age_band) FILTER (is_active) OVER (PARTITION BY period_code, member_id) AS n_bands
    FROM {{labelled_records}}
)
SELECT period_code, date IS NOT NULL AS valid_period, count(*) AS n_records,
       count(*) - count(DISTINCT (member_id, status_code, age, employer_id, wage, received_at)) AS n_repeats,
       count(*) FILTER (NOT is_active) AS n_inactive,
       count(*) - count(member_id) AS n_no_member,
       count(member_id) FILTER (member_id NOT IN (SELECT member_id FROM members)) AS n_unregistered,
       count(*) - count(age) AS n_no_age,
       count(DISTINCT member_id) FILTER (n_bands > 1) AS n_two_bands
FROM records
GROUP BY period_code, date
