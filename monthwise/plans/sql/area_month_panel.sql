SELECT *
FROM (SELECT area_id, measure, date, value FROM {{feed_series_table}} UNION ALL BY NAME FROM {{stored_series}})
PIVOT (
    max(value) FOR measure IN (
        'cpi', 'cpi_ex_housing', 'private_sector', 'public_sector', 'slack', 'hours_x10', 'n_domestic', 'n_foreign',
        'stays', 'population', 'unemployed', 'median_wage', 'trend_value'
    )
)
