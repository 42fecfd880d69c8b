WITH latest AS MATERIALIZED (
    SELECT * FROM ${valid_lines} WHERE folder = 'WorkOrder'
    QUALIFY row_number() OVER (
        PARTITION BY f[1]::BIGINT ORDER BY f[-1]::TIMESTAMP DESC, file_name DESC, line_no DESC) = 1
), orders AS (
    SELECT f[2]::BIGINT AS productid, f[3]::BIGINT AS ordered, f[5]::BIGINT AS scrapped,
           nullif(f[7], '')::TIMESTAMP AS enddate, f[8]::TIMESTAMP AS duedate
    FROM latest
)
SELECT productid, count(*) AS work_orders, count(*) FILTER (enddate IS NULL) AS open_orders,
       count(*) FILTER (enddate > duedate) AS late_orders, sum(ordered)::BIGINT AS ordered_qty,
       sum(ordered - scrapped)::BIGINT AS stocked_qty, sum(scrapped) / sum(ordered) AS scrap_rate
FROM orders GROUP BY productid
