SELECT subcategory AS category, sum(amount) AS total_revenue, sum(orderqty)::BIGINT AS units_ordered
FROM ${labelled_lines} GROUP BY ALL
