-- The active records of the months that are published on 2025-08-15.
SELECT * FROM {{active_records}} WHERE date BETWEEN '2020-01-01' AND '2025-06-01'
