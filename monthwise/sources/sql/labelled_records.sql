-- All member records with their month, if the period code is valid, their age band and their delay.
SELECT *,
       CASE WHEN regexp_full_match(period_code, '[0-9]{4}(0[1-9]|1[0-2])')
            THEN make_date(period_code[1:4]::INT, period_code[5:6]::INT, 1) END AS date,
       CASE WHEN age < 25 THEN 'Undir 25 ára'
            WHEN age < 35 THEN '25-34 ára'
            WHEN age < 45 THEN '35-44 ára'
            WHEN age < 55 THEN '45-54 ára'
            ELSE '55 ára og eldri' END AS age_band,
       coalesce(status_code IN ('A', '.'), false) AS is_active,
       (received_at::DATE - date)::INT AS delay
FROM member_months
