SELECT age, age_band, count(*) AS n_records, count(DISTINCT member_id) AS n_members
FROM {{mature_records}}
GROUP BY age, age_band
