SELECT dataset_id, dataset_name, url,
       coalesce(dataset_name ILIKE '%policy rates%', false) AS name_match,
       dataset_id = 'WS_CBPOL_csv_flat' AS id_match
FROM dataset_catalog
WHERE name_match OR id_match
