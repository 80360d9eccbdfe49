-- The fetches whose payload can be loaded whole. DuckDB reads the first of two equal keys.
WITH objects AS MATERIALIZED (
    SELECT DISTINCT fetch_id, fetched_at, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc
    FROM creature_docs
), elements AS (
    SELECT fetch_id, 'root' AS part, doc AS element FROM objects
    UNION ALL SELECT fetch_id, 'types', unnest(json_extract(doc, '$.types[*]')) FROM objects
    UNION ALL SELECT fetch_id, 'stats', unnest(json_extract(doc, '$.stats[*]')) FROM objects
    UNION ALL SELECT fetch_id, 'abilities', unnest(json_extract(doc, '$.abilities[*]')) FROM objects
), rules(part, path, kind, allowed, longest) AS (
    VALUES ('root', '$.id', 'bigint', [], NULL), ('root', '$.name', 'text', [], 100),
        ('root', '$.height', 'int', ['NULL'], NULL), ('root', '$.weight', 'int', ['NULL'], NULL),
        ('root', '$.base_experience', 'int', ['NULL', 'MISSING'], NULL),
        ('root', '$.order', 'int', ['NULL'], NULL), ('root', '$.is_default', 'flag', ['NULL'], NULL),
        ('root', '$.types', 'array', [], NULL), ('root', '$.stats', 'array', [], NULL),
        ('root', '$.abilities', 'array', [], NULL),
        ('types', '$.slot', 'int', [], NULL), ('types', '$.type.name', 'text', ['NULL'], 50),
        ('types', '$.type.url', 'url', [], NULL),
        ('stats', '$.stat.name', 'text', [], 50), ('stats', '$.base_stat', 'int', ['NULL'], NULL),
        ('stats', '$.effort', 'int', ['NULL'], NULL),
        ('abilities', '$.slot', 'int', [], NULL), ('abilities', '$.is_hidden', 'flag', ['NULL'], NULL),
        ('abilities', '$.ability.name', 'text', ['NULL'], 100),
        ('abilities', '$.ability.url', 'url', [], NULL)
), fields AS (
    SELECT fetch_id, kind, allowed, longest,
        coalesce(json_type(element, path), 'MISSING') AS found,
        json_extract_string(element, path) AS content
    FROM elements JOIN rules USING (part)
), unfit AS (
    SELECT fetch_id
    FROM fields
    WHERE NOT list_contains(allowed, found) AND NOT CASE kind
        WHEN 'bigint' THEN found IN ('BIGINT', 'UBIGINT') AND try_cast(content AS BIGINT) IS NOT NULL
        WHEN 'int' THEN found IN ('BIGINT', 'UBIGINT') AND try_cast(content AS INTEGER) IS NOT NULL
        WHEN 'text' THEN found = 'VARCHAR' AND length(content) <= longest
        WHEN 'url' THEN found = 'VARCHAR' AND regexp_full_match(split_part(content, '/', -2), '[0-9]{1,9}')
        WHEN 'flag' THEN found = 'BOOLEAN'
        ELSE found = 'ARRAY' END
    UNION
    SELECT fetch_id
    FROM elements
    GROUP BY fetch_id, part,
        CASE part WHEN 'stats' THEN element ->> '$.stat.name' ELSE element ->> '$.slot' END,
        CASE part WHEN 'abilities' THEN try_cast(split_part(element ->> '$.ability.url', '/', -2) AS BIGINT) END
    HAVING count(*) > 1
)
SELECT fetch_id, fetched_at, try_cast(doc ->> '$.id' AS BIGINT) AS creature_id, doc
FROM objects ANTI JOIN unfit USING (fetch_id)
