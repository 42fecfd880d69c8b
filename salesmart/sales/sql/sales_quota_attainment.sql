WITH periods AS (
    SELECT businessentityid, quotadate, max(salesquota) AS salesquota,
           lead(quotadate, 1, 'infinity') OVER (PARTITION BY businessentityid ORDER BY quotadate) AS next_date
    FROM (SELECT businessentityid, unnest(quotahistory, recursive := true) FROM employees WHERE salespersonflag)
    WHERE quotadate IS NOT NULL GROUP BY businessentityid, quotadate
), current_headers AS (
    SELECT DISTINCT ON (salesorderid) * FROM sales_order_header
    ORDER BY salesorderid, revisionnumber DESC, modifieddate DESC, subtotal DESC, orderdate DESC NULLS LAST,
             salespersonid DESC NULLS LAST
)
SELECT businessentityid AS salespersonid, quotadate, salesquota, count(salesorderid) AS order_count,
       coalesce(sum(subtotal), 0) AS salestotal,
       CASE WHEN salesquota > 0 THEN salestotal::DOUBLE / salesquota END AS attainment
FROM periods
LEFT JOIN current_headers header
       ON header.salespersonid = businessentityid AND orderdate >= quotadate AND orderdate < next_date
GROUP BY businessentityid, quotadate, salesquota
