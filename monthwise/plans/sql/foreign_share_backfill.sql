SELECT run::DATE AS as_of, date,
       nullif(count(DISTINCT member_id) FILTER (country <> 'Ísland'), 0) AS n_foreign,
       nullif(count(DISTINCT member_id) FILTER (country = 'Ísland'), 0) AS n_domestic,
       n_foreign / (n_foreign + n_domestic) AS ratio
FROM {{active_records}}
JOIN members USING (member_id)
JOIN generate_series(DATE '2024-09-15', DATE '2025-08-15', INTERVAL 1 MONTH) AS runs (run)
    ON date BETWEEN date_trunc('year', run - INTERVAL 60 MONTH) AND run - INTERVAL 75 DAY
WHERE country IS NOT NULL AND (received_at IS NULL OR received_at < run)
GROUP BY run, date
