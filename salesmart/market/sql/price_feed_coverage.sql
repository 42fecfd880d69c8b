WITH days AS (
    SELECT symbol, trade_date, count(DISTINCT adj_close) AS prices FROM daily_prices
    WHERE trade_date IS NOT NULL AND adj_close IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT DISTINCT trade_date FROM days
), spans AS (
    SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date, count(trade_date) AS priced_days,
           count(*) FILTER (prices > 1) AS restated_days
    FROM (SELECT DISTINCT feed_symbol AS symbol FROM symbol_directory WHERE test_issue = 'N')
    LEFT JOIN days USING (symbol) WHERE symbol IS NOT NULL GROUP BY symbol
)
SELECT symbol, first_date, last_date, priced_days,
       (SELECT count(*) FROM calendar WHERE trade_date BETWEEN first_date AND last_date)
           - nullif(priced_days, 0) AS missing_days,
       CASE WHEN priced_days > 0 THEN (SELECT count(*) FROM calendar WHERE trade_date > last_date) END AS days_behind,
       restated_days
FROM spans
