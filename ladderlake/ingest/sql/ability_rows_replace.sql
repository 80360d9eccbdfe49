-- The ability table after a load.
WITH latest AS {{latest_documents}}
SELECT creature_abilities.* FROM creature_abilities ANTI JOIN latest USING (creature_id)
UNION ALL
SELECT creature_id, split_part(element ->> '$.ability.url', '/', -2)::BIGINT,
    element ->> '$.ability.name', (element ->> '$.is_hidden')::BOOLEAN, (element ->> '$.slot')::INTEGER
FROM (SELECT creature_id, unnest(json_extract(doc, '$.abilities[*]')) AS element FROM latest)
