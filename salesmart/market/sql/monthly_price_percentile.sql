SELECT symbol, last_day, quantile_cont(price, 0.95) AS actual_percentile_95, avg(price) AS price_mean,
       stddev_samp(price) AS price_std, price_mean + 2 * price_std AS normal_percentile_95
FROM ${filled_bars} GROUP BY symbol, last_day
