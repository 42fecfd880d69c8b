WITH day_returns AS (
    SELECT symbol, price / previous_price - 1 AS own, avg(own) OVER (PARTITION BY trade_date) AS market
    FROM ${day_pairs} WHERE price > 0 AND previous_price > 0
)
SELECT symbol, count(*) AS return_days, regr_slope(own, market) AS beta, regr_intercept(own, market) AS alpha,
       CASE WHEN min(own) < max(own) THEN corr(own, market) ** 2 END AS r_squared
FROM day_returns GROUP BY symbol HAVING count(*) >= 20 AND min(market) < max(market)
