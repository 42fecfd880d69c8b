WITH keyed AS MATERIALIZED (
    SELECT folder, if(folder LIKE '%Document', path, f[1]::BIGINT::VARCHAR) AS main_part,
           CASE folder WHEN 'ProductDocument' THEN f[1]::BIGINT WHEN 'PurchaseOrderDetail' THEN f[2]::BIGINT END
               AS other_part
    FROM ${valid_lines}
), parents(folder, parent) AS (
    VALUES ('PurchaseOrderDetail', 'PurchaseOrderHeader'), ('ProductDocument', 'Document')
), tallies(table_name, constraint_kind, lines, broken) AS (
    SELECT folder, 'primary_key', count(*), count(*) > 1 FROM keyed GROUP BY folder, main_part, other_part
    UNION ALL
    SELECT folder, 'foreign_key', count(*),
           NOT EXISTS (SELECT 1 FROM keyed other WHERE other.folder = parent AND other.main_part = own.main_part)
    FROM keyed own JOIN parents USING (folder) GROUP BY folder, parent, main_part
    UNION ALL SELECT folder, 'primary_key', 0, false FROM ${extract_fields} WHERE folder <> 'ProductReview'
    UNION ALL SELECT folder, 'foreign_key', 0, false FROM parents
)
SELECT table_name, constraint_kind, sum(lines)::BIGINT AS rows_checked, count(*) FILTER (broken) AS violating_keys,
       sum(if(broken, lines, 0))::BIGINT AS violating_rows
FROM tallies GROUP BY ALL
