SELECT symbol, count(*) + 1 AS streak_score, max(trade_date) AS streak_date
FROM ${day_pairs} WHERE volume <> 0 AND previous_volume <> 0 GROUP BY symbol
