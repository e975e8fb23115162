WITH series AS (FROM {{feed_series_table}} WHERE date >= '2020-01-01' AND value > 0),
deflated AS (
    SELECT area_id, wages.measure, date, wages.value / prices.value AS real_wage
    FROM series AS wages JOIN series AS prices USING (area_id, date)
    WHERE wages.measure IN ('private_sector', 'public_sector') AND prices.measure = 'cpi'
)
SELECT area_id, measure, date,
       first_value(date) OVER in_order AS base_date,
       real_wage / first_value(real_wage) OVER in_order * 100 AS value
FROM deflated
WINDOW in_order AS (PARTITION BY area_id, measure ORDER BY date)
