SELECT symbol, trade_date, price AS adj_close, previous_date, price - previous_price AS price_change,
       sum(coalesce(volume, 0)) OVER (PARTITION BY symbol ORDER BY day_no)::BIGINT AS running_volume
FROM ${day_pairs}
