-- Each creature's stored state and those of its accepted documents, where they differ from the one before.
WITH accepted AS MATERIALIZED (
    FROM {{accepted_documents}}
), types AS (
    SELECT fetch_id, list(element ->> '$.type.name' ORDER BY (element ->> '$.slot')::INTEGER) AS names
    FROM (SELECT fetch_id, unnest(json_extract(doc, '$.types[*]')) AS element FROM accepted)
    GROUP BY fetch_id
), stat_rows AS (
    SELECT fetch_id, element ->> '$.stat.name' AS stat, (element ->> '$.base_stat')::DOUBLE AS base
    FROM (SELECT fetch_id, unnest(json_extract(doc, '$.stats[*]')) AS element FROM accepted)
), stats AS (
    SELECT fetch_id,
        coalesce(max(base) FILTER (stat = 'hp'), 0) AS hp,
        coalesce(max(base) FILTER (stat = 'attack'), 0) AS attack,
        coalesce(max(base) FILTER (stat = 'defense'), 0) AS defense,
        coalesce(max(base) FILTER (stat = 'special-attack'), 0) AS special_attack,
        coalesce(max(base) FILTER (stat = 'special-defense'), 0) AS special_defense,
        coalesce(max(base) FILTER (stat = 'speed'), 0) AS speed
    FROM stat_rows
    GROUP BY fetch_id
), states AS (
    SELECT creature_id, NULL::BIGINT AS fetch_id, NULL::TIMESTAMP AS valid_from, name_original AS creature_name,
        primary_type, secondary_type, hp, attack, defense, special_attack, special_defense, speed
    FROM {{creature_dimension}}
    UNION ALL
    SELECT creature_id, fetch_id, fetched_at, doc ->> '$.name',
        names[1], names[2], hp, attack, defense, special_attack, special_defense, speed
    FROM accepted LEFT JOIN types USING (fetch_id) LEFT JOIN stats USING (fetch_id)
), versions AS (
    FROM (
        SELECT *, to_json(row(
            creature_name, primary_type, secondary_type, hp, attack, defense, special_attack, special_defense, speed
        ))::VARCHAR AS state
        FROM states
    )
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY creature_id ORDER BY valid_from NULLS FIRST, fetch_id)
)
SELECT creature_id, row_number() OVER history::INTEGER AS version_number, fetch_id, valid_from,
    lead(valid_from) OVER history AS valid_to, * EXCLUDE (creature_id, fetch_id, valid_from, state)
FROM versions
WINDOW history AS (PARTITION BY creature_id ORDER BY valid_from NULLS FIRST, fetch_id)
