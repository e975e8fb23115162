WITH labelled AS (
    SELECT date, member_id, age_band,
           CASE WHEN sex IS NULL THEN 'unknown' WHEN sex = 'Karl' THEN 'Karlar' ELSE 'Konur' END AS sex,
           CASE WHEN country IS NULL THEN 'unknown' WHEN country = 'Ísland' THEN 'islenskt' ELSE 'erlent'
           END AS citizenship
    FROM {{mature_records}} LEFT JOIN members USING (member_id)
), counted AS (
    SELECT date, sex, citizenship, age_band, count(DISTINCT member_id) AS n_members
    FROM labelled
    GROUP BY date, CUBE (sex, citizenship, age_band)
)
SELECT date, coalesce(sex, 'Alls') AS sex, coalesce(citizenship, 'Alls') AS citizenship,
       coalesce(age_band, 'Alls') AS age_band, n_members
FROM counted
