SELECT DISTINCT member_id, period_code, status_code, age, employer_id, wage, received_at, date
FROM {{labelled_records}}
WHERE member_id IS NOT NULL AND date IS NOT NULL
