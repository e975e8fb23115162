-- The fields of each feed.
SELECT feed, measures, labels || measures AS names, len(labels) AS n_labels, len(names) AS n_fields
FROM (VALUES
    ('prices', ['period_code'], ['cpi', 'cpi_ex_housing']),
    ('wages', ['period_code'], ['private_sector', 'public_sector']),
    ('slack', ['period_code'], ['slack']),
    ('hours', ['period_code', 'sex', 'unit'], ['hours_x10']),
    ('travellers', ['period_code'], ['n_domestic', 'n_foreign']),
    ('stays', ['year', 'month_name'], ['stays']),
    ('survey', ['period_code'], ['population', 'unemployed'])
) AS layouts (feed, labels, measures)
