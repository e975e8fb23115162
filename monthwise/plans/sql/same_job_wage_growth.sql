WITH records AS (
    SELECT DISTINCT member_id, date, status_code, age, employer_id, wage, received_at FROM {{active_records}}
), pay AS (
    SELECT member_id, employer_id, date, sum(wage)::BIGINT AS pay FROM records GROUP BY ALL HAVING sum(wage) > 0
), jobs AS (
    SELECT later.date, sex, later.pay, earlier.pay AS earlier_pay
    FROM pay AS later
    JOIN pay AS earlier ON earlier.member_id = later.member_id AND earlier.employer_id = later.employer_id
                       AND earlier.date = later.date - INTERVAL 12 MONTH
    LEFT JOIN members ON members.member_id = later.member_id
    WHERE later.date BETWEEN '2020-01-01' AND '2025-06-01'
)
SELECT date, sex, count(*) AS n_jobs, count(*) FILTER (pay > earlier_pay) AS n_raised,
       median(pay / earlier_pay - 1) AS median_growth
FROM (
    SELECT * REPLACE ('Alls' AS sex) FROM jobs
    UNION ALL
    SELECT * REPLACE (if(sex = 'Karl', 'Karlar', 'Konur') AS sex) FROM jobs WHERE sex IS NOT NULL
)
GROUP BY date, sex
