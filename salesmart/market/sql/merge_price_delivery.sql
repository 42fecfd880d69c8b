WITH stored AS (
    SELECT symbol, trade_date, max(open_price) AS open_price, max(high_price) AS high_price,
           max(low_price) AS low_price, max(close_price) AS close_price, max(adj_close) AS adj_close,
           max(volume) AS volume
    FROM daily_prices WHERE trade_date IS NOT NULL GROUP BY symbol, trade_date
), delivered AS (
    SELECT * EXCLUDE (file_name, line_no) FROM ${delivered_prices} WHERE trade_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY line_no DESC) = 1
)
SELECT stored.*, 'kept' AS merge_action FROM stored ANTI JOIN delivered USING (symbol, trade_date)
UNION ALL
SELECT delivered.*, 'updated' FROM delivered SEMI JOIN stored USING (symbol, trade_date)
UNION ALL
SELECT delivered.*, 'inserted' FROM delivered ANTI JOIN stored USING (symbol, trade_date)
