SELECT 'sex' AS attribute, sex AS wording,
       CASE WHEN sex = 'Karl' THEN 'Karlar' WHEN sex IS NOT NULL THEN 'Konur' END AS counted_as, count(*) AS n_members
FROM members
GROUP BY sex
UNION ALL
SELECT 'country', country, CASE WHEN country = 'Ísland' THEN 'islenskt' WHEN country IS NOT NULL THEN 'erlent' END,
       count(*)
FROM members
GROUP BY country
