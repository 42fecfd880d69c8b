WITH latest AS MATERIALIZED (
    SELECT * FROM ${valid_lines} WHERE folder IN ('PurchaseOrderHeader', 'PurchaseOrderDetail')
    QUALIFY row_number() OVER (
        PARTITION BY folder, f[1]::BIGINT, CASE folder WHEN 'PurchaseOrderDetail' THEN f[2]::BIGINT END
        ORDER BY f[-1]::TIMESTAMP DESC, file_name DESC, line_no DESC) = 1
)
SELECT header.f[5]::BIGINT AS vendorid, count(DISTINCT header.f[1]::BIGINT) AS order_count,
       sum(line.f[4]::INTEGER * line.f[6]::DECIMAL(38, 4)) AS purchase_value,
       sum(line.f[8]::DECIMAL(38, 4) - line.f[9]::DECIMAL(38, 4)) AS stocked_qty,
       sum(line.f[9]::DOUBLE) / nullif(sum(line.f[8]::DOUBLE), 0) AS rejection_rate
FROM latest header JOIN latest line ON header.f[1]::BIGINT = line.f[1]::BIGINT
WHERE header.folder = 'PurchaseOrderHeader' AND line.folder = 'PurchaseOrderDetail'
GROUP BY ALL
