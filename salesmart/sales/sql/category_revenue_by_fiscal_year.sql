SELECT *, total_revenue::DOUBLE / nullif(sum(total_revenue) OVER (PARTITION BY fiscalyear), 0) AS revenue_share
FROM (
    SELECT top_category AS category, year(modifieddate + INTERVAL 6 MONTH)::INTEGER AS fiscalyear,
           sum(amount) AS total_revenue, sum(orderqty)::BIGINT AS units_ordered,
           count(DISTINCT salesorderid) AS order_count
    FROM ${labelled_lines} GROUP BY ALL
)
