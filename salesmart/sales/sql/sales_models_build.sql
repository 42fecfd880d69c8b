WITH lines AS ${labelled_lines}, headers AS ${labelled_headers}
SELECT 'salesorderheader' AS model, count(*) AS row_count, sum(totaldue) AS total_amount FROM headers
UNION ALL SELECT 'salesorderdetail', count(*), sum(amount) FROM lines
UNION ALL SELECT 'category_details', count(DISTINCT subcategory), sum(amount) FROM lines
UNION ALL SELECT 'monthly_order_average', count(DISTINCT last_day(modifieddate)), sum(amount) FROM lines
UNION ALL
SELECT 'territory_details', count(DISTINCT (territory_name, last_day(modifieddate))), sum(totaldue) FROM headers
