SELECT period_code AS period, date,
       nullif(count(DISTINCT member_id) FILTER (country <> 'Ísland'), 0) AS n_foreign,
       nullif(count(DISTINCT member_id) FILTER (country = 'Ísland'), 0) AS n_domestic,
       n_foreign / (n_foreign + n_domestic) AS ratio
FROM {{mature_records}} JOIN members USING (member_id)
WHERE country IS NOT NULL
GROUP BY period_code, date
