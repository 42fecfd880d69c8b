WITH tree AS MATERIALIZED (SELECT * FROM ${valid_lines} WHERE folder = 'Document')
SELECT path AS documentnode, (len(string_split(path, '/')) - 2)::INTEGER AS documentlevel, f[3] AS title,
       f[5] = '1' AS folderflag,
       (SELECT count(*) FROM tree other
        WHERE own.path LIKE '%/' AND other.path <> own.path AND starts_with(other.path, own.path)) AS documents_below
FROM tree own
