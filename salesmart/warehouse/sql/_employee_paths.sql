WITH nodes AS (SELECT businessentityid, coalesce(org, '') AS node FROM employees)
SELECT businessentityid, path FROM nodes LEFT JOIN ${node_paths} USING (node)
