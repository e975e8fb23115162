WITH settled AS (
    SELECT *, count(*) OVER (PARTITION BY date) AS n_final
    FROM {{first_arrivals}}
    WHERE date BETWEEN '2020-01-01' AND '2024-08-01'
), shares AS (
    SELECT age_days, if(isfinite(factor), factor, 1) AS factor, count(member_id) / n_final AS share
    FROM lag_factors LEFT JOIN settled ON delay <= age_days
    GROUP BY age_days, lag_factors.factor, date, n_final
)
SELECT age_days, factor, count(share) AS n_months,
       avg(abs(share - 1)) AS raw_error, avg(abs(share * factor - 1)) AS adjusted_error
FROM shares
GROUP BY age_days, factor
