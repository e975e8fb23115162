WITH paid AS (FROM {{member_month_table}} WHERE wage > 0 AND date BETWEEN '2020-01-01' AND '2025-06-01')
SELECT date, sex, count(*) AS n_members, median(wage::DOUBLE) AS median_wage
FROM (
    SELECT date, 'Alls' AS sex, wage FROM paid
    UNION ALL
    SELECT date, if(sex = 'Karl', 'Karlar', 'Konur'), wage FROM paid WHERE sex IS NOT NULL
)
GROUP BY date, sex
