WITH changes AS (
    SELECT area_id, measure, date, calendar_change AS change FROM {{yoy_change}} WHERE change IS NOT NULL
), per_area AS (
    SELECT earlier.measure AS leader, later.measure AS follower,
           date_diff('month', earlier.date, later.date)::INT AS lag_months,
           area_id, count(*) AS n_pairs, corr(earlier.change, later.change) AS correlation
    FROM changes AS earlier JOIN changes AS later USING (area_id)
    WHERE leader != follower AND lag_months BETWEEN 0 AND 12
    GROUP BY ALL
    HAVING n_pairs >= 24 AND least(stddev_pop(earlier.change), stddev_pop(later.change)) > 1e-12
)
SELECT leader, follower, lag_months,
       count(*) AS n_areas, sum(n_pairs)::BIGINT AS n_pairs, avg(correlation) AS mean_correlation
FROM per_area
GROUP BY ALL
