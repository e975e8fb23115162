-- The months whose member counts are published on 2025-08-15.
SELECT month::DATE AS date
FROM generate_series(DATE '2020-01-01', DATE '2025-06-01', INTERVAL 1 MONTH) AS months (month)
