SELECT trade_date, symbol, adj_close, own_price IS NULL AS was_filled FROM ${fund_matrix}
