SELECT * FROM ${fund_correlations} WHERE symbol <> partner
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 9) DESC, partner) = 1
