SELECT symbol, last_day(trade_date) AS last_day, coalesce(volume, 0) AS volume, coalesce(adj_close, 0) AS price
FROM daily_prices
