WITH RECURSIVE links AS MATERIALIZED (
    SELECT try_cast(f[2] AS BIGINT) AS assembly, try_cast(f[3] AS BIGINT) AS component, max(f[8]::DOUBLE) AS qty
    FROM ${valid_lines} WHERE folder = 'BillOfMaterials' AND f[5] IS NULL GROUP BY ALL
), routes AS (
    SELECT component AS root, component, 0 AS depth, 1::DOUBLE AS qty, [component] AS visited, false AS looped
    FROM links WHERE assembly IS NULL
    UNION ALL
    SELECT root, links.component, depth + 1, routes.qty * links.qty, list_append(visited, links.component),
           list_contains(visited, links.component)
    FROM routes JOIN links ON links.assembly = routes.component WHERE NOT looped
), endless AS (
    SELECT root, component FROM routes WHERE looped
    UNION
    SELECT root, links.component FROM endless JOIN links ON links.assembly = endless.component
)
SELECT root AS root_productid, component AS componentid, min(depth) AS min_depth,
       CASE WHEN count(endless.root) = 0 THEN sum(qty) END AS total_qty
FROM routes LEFT JOIN endless USING (root, component) WHERE depth > 0 GROUP BY root, component
