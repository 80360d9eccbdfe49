-- The type table after a load.
WITH latest AS {{latest_documents}}
SELECT creature_types.* FROM creature_types ANTI JOIN latest USING (creature_id)
UNION ALL
SELECT creature_id, split_part(element ->> '$.type.url', '/', -2)::BIGINT, element ->> '$.type.name',
    (element ->> '$.slot')::INTEGER
FROM (SELECT creature_id, unnest(json_extract(doc, '$.types[*]')) AS element FROM latest)
