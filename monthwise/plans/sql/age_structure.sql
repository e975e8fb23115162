SELECT date, age_band, count(DISTINCT member_id) AS n_members FROM {{mature_records}} GROUP BY date, age_band
