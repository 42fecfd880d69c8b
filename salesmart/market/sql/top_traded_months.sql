SELECT row_number() OVER (ORDER BY avg(volume) DESC, symbol, last_day NULLS LAST)::INTEGER AS place,
       symbol, last_day, avg(volume) AS volume_average
FROM ${filled_bars}
WHERE symbol IN (SELECT symbol FROM symbol_directory)
GROUP BY symbol, last_day
QUALIFY place <= 20
