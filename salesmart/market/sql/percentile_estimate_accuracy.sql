WITH errors AS (
    SELECT last_day, (avg(price) + 2 * stddev_samp(price)) / quantile_cont(price, 0.95) - 1 AS relative_error
    FROM ${filled_bars} GROUP BY symbol, last_day HAVING count(*) > 1 AND quantile_cont(price, 0.95) > 0
)
SELECT last_day, count(*) AS symbol_count, avg(abs(relative_error)) AS mean_relative_error,
       count(*) FILTER (relative_error > 0.01) AS too_high, count(*) FILTER (relative_error < -0.01) AS too_low
FROM errors GROUP BY last_day
