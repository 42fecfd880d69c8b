SELECT date_trunc('month', modifieddate)::DATE AS month_start, count(revisionnumber) AS header_rows,
       count(salesorderdetailid) AS detail_rows, coalesce(sum(totaldue), 0) AS total_due,
       coalesce(sum(amount), 0) AS total_revenue
FROM (SELECT * FROM sales_order_header UNION ALL BY NAME SELECT * FROM ${labelled_lines})
GROUP BY ALL
