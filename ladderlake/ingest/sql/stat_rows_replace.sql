-- The stat table after a load.
WITH latest AS {{latest_documents}}
SELECT creature_stats.* FROM creature_stats ANTI JOIN latest USING (creature_id)
UNION ALL
SELECT creature_id, element ->> '$.stat.name', (element ->> '$.base_stat')::INTEGER,
    (element ->> '$.effort')::INTEGER
FROM (SELECT creature_id, unnest(json_extract(doc, '$.stats[*]')) AS element FROM latest)
