WITH valid_lines AS MATERIALIZED ${valid_lines},
links AS (
    SELECT f[1]::BIGINT AS productid, path AS documentnode, count(*) AS link_rows, max(f[3]::TIMESTAMP) AS last_modified
    FROM valid_lines WHERE folder = 'ProductDocument' GROUP BY ALL
)
SELECT links.*, count(path) AS document_rows, min(f[3]) AS title
FROM links LEFT JOIN valid_lines ON folder = 'Document' AND path = documentnode GROUP BY ALL
