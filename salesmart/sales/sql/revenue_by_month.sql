SELECT year(modifieddate)::INTEGER AS year, month(modifieddate)::INTEGER AS month, sum(amount) AS total_revenue,
       sum(orderqty)::BIGINT AS units_ordered
FROM ${labelled_lines} GROUP BY ALL
