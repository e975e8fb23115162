SELECT member_id, date, count(*) AS n_records, count(DISTINCT employer_id) AS n_employers,
       max(age) AS age, sum(wage)::BIGINT AS wage,
       member_id IN (SELECT member_id FROM members) AS registered, sex, country
FROM (SELECT DISTINCT * FROM {{active_records}}) LEFT JOIN members USING (member_id)
GROUP BY member_id, date, sex, country
