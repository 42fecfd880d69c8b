WITH nodes AS MATERIALIZED (
    SELECT *, CASE folder WHEN 'Document' THEN coalesce(f[1], '') WHEN 'ProductDocument' THEN f[2] END AS node
    FROM ${checked_lines} WHERE reason IS NULL
)
SELECT * FROM nodes LEFT JOIN ${node_paths} USING (node)
