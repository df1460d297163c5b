WITH RECURSIVE members AS (
    SELECT source, loaded_at, NULL::VARCHAR AS path, payload::JSON AS member
    FROM all_payloads WHERE readable
    UNION ALL
    SELECT source, loaded_at, concat_ws('.', path, child.key), child.value
    FROM (
        SELECT *, unnest(map_entries(member::MAP(VARCHAR, JSON))) AS child
        FROM members WHERE json_type(member) = 'OBJECT'
    )
)
SELECT source, path,
       CASE ifnull(json_type(member), 'NULL')
           WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
           WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number'
       END AS json_type,
       count(*) AS occurrences, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM members
WHERE path IS NOT NULL
GROUP BY ALL
