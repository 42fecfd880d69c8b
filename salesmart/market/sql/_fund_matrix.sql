WITH funds AS (SELECT DISTINCT symbol FROM symbol_directory WHERE etf = 'Y' AND symbol IS NOT NULL),
days AS (SELECT * FROM ${trading_days} WHERE symbol IN (SELECT symbol FROM funds)),
grid AS (SELECT symbol, unnest((SELECT list(DISTINCT trade_date) FROM days)) AS trade_date FROM funds)
SELECT trade_date, symbol, price AS own_price, coalesce(price, avg(price) OVER (PARTITION BY symbol)) AS adj_close
FROM grid LEFT JOIN days USING (symbol, trade_date)
