SELECT listing_no, months.*, listing.* EXCLUDE (listing_no, symbol)
FROM (
    SELECT symbol, last_day, avg(volume) AS volume_average, avg(price) AS close_price_average,
           avg(volume * price) AS turnover_average, stddev_samp(volume) AS volume_volatility,
           stddev_samp(price) AS close_price_volatility, stddev_samp(volume * price) AS turnover_volatility
    FROM ${filled_bars} GROUP BY symbol, last_day
) months
JOIN symbol_directory listing ON listing.symbol = months.symbol
