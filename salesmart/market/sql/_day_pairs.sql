SELECT today.*, prior.trade_date AS previous_date, prior.price AS previous_price, prior.volume AS previous_volume
FROM ${trading_days} today
LEFT JOIN ${trading_days} prior ON prior.symbol = today.symbol AND prior.day_no = today.day_no - 1
