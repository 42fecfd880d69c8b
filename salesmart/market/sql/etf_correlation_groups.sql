WITH RECURSIVE links AS MATERIALIZED (
    SELECT symbol, partner FROM ${fund_correlations} WHERE round(correlation, 9) >= 0.98
), chained AS (
    SELECT * FROM links
    UNION
    SELECT chained.symbol, links.partner FROM chained JOIN links ON links.symbol = chained.partner
)
SELECT symbol, min(partner) AS group_symbol, count(*) AS group_size FROM chained GROUP BY symbol
