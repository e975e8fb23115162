SELECT date, n_foreign, n_domestic, ratio FROM {{foreign_share}}
