SELECT subcategory AS category, modifieddate::DATE AS sales_date, count(*) AS line_count,
       sum(orderqty)::BIGINT AS units_ordered, sum(amount) AS total_revenue
FROM (SELECT DISTINCT * FROM ${labelled_lines}) GROUP BY ALL
