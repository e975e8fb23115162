WITH counts AS (
    SELECT employer_id, date, count(DISTINCT member_id) AS n_reported, (DATE '2025-08-15' - date)::INT AS age_days
    FROM {{active_records}}
    WHERE date BETWEEN '2020-01-01' AND '2025-08-01'
    GROUP BY employer_id, date
), factored AS (
    SELECT counts.*, if(isfinite(factor), factor, 1) AS factor FROM counts LEFT JOIN lag_factors USING (age_days)
)
SELECT *, n_reported * factor AS n_adjusted FROM factored
