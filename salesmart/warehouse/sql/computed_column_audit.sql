WITH numbers AS MATERIALIZED (
    SELECT folder, file_name, line_no, [try_cast(cell AS DECIMAL(19, 4)) FOR cell IN f] AS n FROM ${valid_lines}
)
SELECT table_name, column_name, file_name, line_no, delivered::DECIMAL(38, 4) AS delivered_value,
       computed::DECIMAL(38, 4) AS computed_value
FROM (
    SELECT folder, 'linetotal', file_name, line_no, n[7], n[4] * n[6] FROM numbers WHERE folder = 'PurchaseOrderDetail'
    UNION ALL
    SELECT folder, 'stockedqty', file_name, line_no, n[10], n[8] - n[9]
    FROM numbers WHERE folder = 'PurchaseOrderDetail'
    UNION ALL
    SELECT folder, 'totaldue', file_name, line_no, n[12], n[9] + n[10] + n[11]
    FROM numbers WHERE folder = 'PurchaseOrderHeader'
    UNION ALL
    SELECT folder, 'stockedqty', file_name, line_no, n[4], n[3] - n[5] FROM numbers WHERE folder = 'WorkOrder'
) formulas(table_name, column_name, file_name, line_no, delivered, computed)
WHERE delivered IS NULL OR delivered <> computed
