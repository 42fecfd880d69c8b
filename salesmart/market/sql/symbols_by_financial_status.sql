SELECT etf, coalesce(financial_status, 'Unspecified') AS financial_status, count(*) AS symbol_count,
       coalesce(max(meaning), 'Unspecified') AS definition
FROM symbol_directory LEFT JOIN ${definitions} d ON d.definition = 'Financial_Status' AND d.code = financial_status
GROUP BY 1, 2
