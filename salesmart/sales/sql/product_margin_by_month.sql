WITH periods AS (SELECT productid, unnest(costhistory, recursive := true) FROM products),
costed AS (
    SELECT line.*, products.standardcost,
           (SELECT period.standardcost FROM periods period
            WHERE period.productid = line.productid AND period.standardcost IS NOT NULL
              AND period.startdate::DATE <= line.modifieddate::DATE
              AND (period.enddate IS NULL OR period.enddate::DATE >= line.modifieddate::DATE)
            ORDER BY period.startdate DESC, period.standardcost DESC LIMIT 1) AS period_cost
    FROM ${labelled_lines} line JOIN products USING (productid)
)
SELECT productid, date_trunc('month', modifieddate)::DATE AS month_start, sum(amount) AS revenue,
       sum(orderqty * coalesce(period_cost, standardcost)::DECIMAL(38, 4)) AS total_cost,
       revenue - total_cost AS margin, count(*) - count(period_cost) AS fallback_lines
FROM costed GROUP BY 1, 2
