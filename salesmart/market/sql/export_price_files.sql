SELECT symbol, symbol || '.csv' AS file_name, count(*) AS price_rows, min(trade_date) AS first_date,
       max(trade_date) AS last_date, sum(volume)::BIGINT AS total_volume, sum(adj_close) AS adj_close_sum
FROM daily_prices
WHERE symbol IN (SELECT feed_symbol FROM symbol_directory WHERE test_issue = 'N')
GROUP BY symbol
