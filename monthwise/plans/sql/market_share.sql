WITH counts AS (
    SELECT date, sex, count(DISTINCT member_id) AS n
    FROM {{mature_records}} LEFT JOIN members USING (member_id)
    GROUP BY date, sex
), corrected AS (
    SELECT date, CASE WHEN sex = 'Karl' THEN 'Karlar' WHEN sex IS NOT NULL THEN 'Konur' END AS sex,
           n * if(isfinite(factor), factor, 1) AS n_members
    FROM counts LEFT JOIN lag_factors ON age_days = DATE '2025-08-15' - date
), employed AS (
    SELECT CASE WHEN regexp_full_match(period_code[1:4], '[0-9]{4}')
                 AND regexp_full_match(period_code[6:7], '0?[1-9]|1[0-2]')
                THEN make_date(period_code[1:4]::INT, period_code[6:7]::INT, 1) END AS date,
           sex, total_employed - public_employed AS difference,
           if(isfinite(difference), difference, NULL) AS private_sector
    FROM employment
)
SELECT corrected.*, private_sector, n_members / nullif(private_sector, 0) AS ratio
FROM corrected
LEFT JOIN employed ON employed.date = corrected.date AND employed.sex IS NOT DISTINCT FROM corrected.sex
