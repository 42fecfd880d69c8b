SELECT * FROM symbol_directory WHERE test_issue = 'N' AND feed_symbol IN (SELECT symbol FROM daily_prices)
