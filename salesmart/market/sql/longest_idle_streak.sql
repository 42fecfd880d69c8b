WITH idle AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY symbol ORDER BY day_no) AS streak
    FROM ${trading_days} WHERE volume = 0
)
SELECT symbol, count(*) AS streak_days, min(trade_date) AS start_date, max(trade_date) AS end_date,
       count(*) OVER (PARTITION BY symbol) AS streak_count
FROM idle GROUP BY symbol, streak
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY streak_days DESC, start_date) = 1
