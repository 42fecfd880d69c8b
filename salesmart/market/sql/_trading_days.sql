SELECT symbol, trade_date, max(adj_close) AS price, max(volume) AS volume,
       row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS day_no
FROM daily_prices WHERE trade_date IS NOT NULL GROUP BY symbol, trade_date
