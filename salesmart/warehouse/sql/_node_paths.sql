-- Decodes the column node of a relation named nodes, one code per recursion step.
WITH RECURSIVE codes(prefix, width, places, base) AS (
    VALUES ('01', 5, [3, 4], 0), ('100', 6, [4, 5], 4), ('101', 7, [4, 5, 6], 8),
           ('110', 12, [4, 5, 7, 9, 10, 11], 16), ('1110', 18, [5, 6, 7, 9, 10, 11, 13, 15, 16, 17], 80)
), steps AS (
    SELECT DISTINCT node, '/' AS path,
           rtrim(array_to_string([lpad(bin(instr('123456789abcdef', lower(node[i]))), 4, '0')
                                  FOR i IN range(1, length(node) + 1)], ''), '0') AS rest
    FROM nodes WHERE regexp_full_match(node, '([0-9a-fA-F]{2})*')
    UNION ALL
    SELECT node,
           path || (base + ('0b' || array_to_string([rpad(rest, 18, '0')[i] FOR i IN places], ''))::INTEGER)
                || if(rest[width] = '0', '.', '/'),
           rest[width + 1:]
    FROM steps JOIN codes ON starts_with(rest, prefix)
)
SELECT node, max(path) AS path FROM steps GROUP BY node
