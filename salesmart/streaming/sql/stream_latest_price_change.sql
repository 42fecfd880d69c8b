SELECT symbol, days[1].trade_date AS last_date, days[1].price AS last_price, days[2].trade_date AS previous_date,
       days[2].price AS previous_price, last_price - previous_price AS price_change
FROM (
    SELECT symbol, list({'trade_date': trade_date, 'price': price} ORDER BY trade_date DESC) AS days
    FROM ${trading_days} WHERE price IS NOT NULL GROUP BY symbol
)
