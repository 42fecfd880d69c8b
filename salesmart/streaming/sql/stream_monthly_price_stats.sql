SELECT symbol, last_day, count(*) AS price_rows, avg(volume) AS volume_average, avg(price) AS close_price_average,
       avg(volume * price) AS turnover_average, stddev_samp(price) AS close_price_volatility
FROM ${filled_bars} WHERE last_day IS NOT NULL GROUP BY symbol, last_day
