SELECT etf, coalesce(listing_exchange, 'Unspecified') AS listing_exchange, count(*) AS symbol_count,
       coalesce(max(meaning), 'Unspecified') AS definition
FROM symbol_directory LEFT JOIN ${definitions} d ON d.definition = 'Listing_Exchange' AND d.code = listing_exchange
GROUP BY 1, 2
