WITH moving AS (SELECT * FROM ${fund_matrix} QUALIFY count(DISTINCT own_price) OVER (PARTITION BY symbol) > 1)
SELECT a.symbol, b.symbol AS partner, corr(a.adj_close, b.adj_close) AS correlation
FROM moving a JOIN moving b USING (trade_date)
GROUP BY a.symbol, b.symbol
