SELECT symbol AS symbol_a, partner AS symbol_b, correlation
FROM ${fund_correlations} WHERE symbol < partner AND abs(round(correlation, 9)) >= 0.98
