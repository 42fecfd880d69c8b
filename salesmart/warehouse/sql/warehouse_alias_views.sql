WITH ids(view_name, id) AS (
    SELECT 'pe.be', businessentityid FROM business_entities
    UNION ALL SELECT 'pe.a', addressid FROM addresses
    UNION ALL SELECT 'hr.e', businessentityid FROM employees
    UNION ALL SELECT 'hr.jc', jobcandidateid FROM job_candidates
    UNION ALL SELECT 'pr.p', productid FROM products
    UNION ALL SELECT 'pr.pm', productmodelid FROM product_models
    UNION ALL SELECT 'sa.soh', salesorderid FROM sales_order_header
    UNION ALL SELECT 'sa.sod', salesorderdetailid FROM sales_order_detail
), widths(view_name, column_count) AS (
    VALUES ('pe.be', 22), ('pe.a', 10), ('hr.e', 25), ('hr.jc', 5), ('pr.p', 20), ('pr.pm', 8), ('sa.soh', 26),
           ('sa.sod', 11)
)
SELECT view_name, column_count, count(id) AS row_count, count(DISTINCT id) AS distinct_ids, min(id) AS min_id,
       max(id) AS max_id
FROM widths LEFT JOIN ids USING (view_name) GROUP BY ALL
