WITH document AS (
    SELECT try_cast(string_agg(line_text, chr(10) ORDER BY line_no) AS JSON) AS body
    FROM landing_lines WHERE folder = 'definitions' AND file_name = 'definitions.json'
), members AS (
    SELECT unnest(map_entries(try_cast(body AS MAP(VARCHAR, MAP(VARCHAR, VARCHAR))))) AS member FROM document
)
SELECT member.key AS definition, unnest(map_keys(member.value)) AS code, unnest(map_values(member.value)) AS meaning
FROM members
