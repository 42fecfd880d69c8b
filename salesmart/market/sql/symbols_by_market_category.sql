SELECT etf, coalesce(market_category, 'Unspecified') AS market_category, count(*) AS symbol_count,
       coalesce(max(meaning), 'Unspecified') AS definition
FROM symbol_directory LEFT JOIN ${definitions} d ON d.definition = 'Market_Category' AND d.code = market_category
GROUP BY 1, 2
