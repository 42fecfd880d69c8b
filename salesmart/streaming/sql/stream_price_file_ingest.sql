SELECT * FROM ${delivered_prices} WHERE trade_date IS NOT NULL
