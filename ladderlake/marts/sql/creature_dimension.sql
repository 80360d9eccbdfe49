-- One wide, cleaned row per creature.
WITH stats AS (
    SELECT creature_id,
        coalesce(max(base_stat) FILTER (stat_name = 'hp'), 0)::DOUBLE AS hp,
        coalesce(max(base_stat) FILTER (stat_name = 'attack'), 0)::DOUBLE AS attack,
        coalesce(max(base_stat) FILTER (stat_name = 'defense'), 0)::DOUBLE AS defense,
        coalesce(max(base_stat) FILTER (stat_name = 'special-attack'), 0)::DOUBLE AS special_attack,
        coalesce(max(base_stat) FILTER (stat_name = 'special-defense'), 0)::DOUBLE AS special_defense,
        coalesce(max(base_stat) FILTER (stat_name = 'speed'), 0)::DOUBLE AS speed
    FROM creature_stats
    GROUP BY creature_id
), types AS (
    SELECT creature_id, list(type_name ORDER BY slot) AS names FROM creature_types GROUP BY creature_id
)
SELECT creature_id,
    regexp_replace(lower(creature_name), '[^a-z0-9-]', '', 'g') AS name_clean,
    creature_name AS name_original,
    height / 10 AS height_m,
    weight / 10 AS weight_kg,
    coalesce(base_experience, 0) AS base_experience,
    order_id, is_default, created_at,
    hp, attack, defense, special_attack, special_defense, speed,
    hp + attack + defense + special_attack + special_defense + speed AS total_stats,
    (attack + defense) / 2 AS physical_power,
    (special_attack + special_defense) / 2 AS special_power,
    (hp + defense + special_defense) / 3 AS bulk,
    (attack + special_attack) / 2 AS offensive_power,
    names[1] AS primary_type,
    names[2] AS secondary_type,
    names[1] || coalesce('/' || names[2], '') AS type_combination,
    CASE WHEN creature_id <= 151 THEN 1 WHEN creature_id <= 251 THEN 2 WHEN creature_id <= 386 THEN 3
        WHEN creature_id <= 493 THEN 4 WHEN creature_id <= 649 THEN 5 WHEN creature_id <= 721 THEN 6
        WHEN creature_id <= 809 THEN 7 WHEN creature_id <= 905 THEN 8 ELSE 9 END AS generation,
    coalesce(total_stats >= 600, false) AS is_legendary,
    CASE WHEN total_stats >= 600 THEN 'Legendary' WHEN total_stats >= 520 THEN 'High'
        WHEN total_stats >= 450 THEN 'Medium' WHEN total_stats >= 350 THEN 'Low'
        ELSE 'Very Low' END AS stat_tier
FROM creatures LEFT JOIN stats USING (creature_id) LEFT JOIN types USING (creature_id)
