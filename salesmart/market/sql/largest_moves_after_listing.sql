SELECT symbol,
       min(move) AS largest_decrease,
       first(trade_date ORDER BY move, trade_date) FILTER (move IS NOT NULL) AS largest_decrease_date,
       max(move) AS largest_increase,
       first(trade_date ORDER BY move DESC, trade_date) FILTER (move IS NOT NULL) AS largest_increase_date
FROM (SELECT *, price - previous_price AS move FROM ${day_pairs})
WHERE trade_date > (SELECT min(trade_date) FROM daily_prices)
GROUP BY symbol
