-- Rows that break each kind of constraint, per table.
WITH flags(table_name, bad_key, clashes, parent, lacks_value, is_overlong) AS (
    SELECT 'creatures', creature_id IS NULL OR count(*) OVER (PARTITION BY creature_id) > 1,
        false, NULL, creature_name IS NULL, length(creature_name) > 100
    FROM creatures
    UNION ALL
    SELECT 'creature_types',
        creature_id IS NULL OR slot IS NULL OR count(*) OVER (PARTITION BY creature_id, slot) > 1,
        false, creature_id, false, length(type_name) > 50
    FROM creature_types
    UNION ALL
    SELECT 'creature_stats',
        creature_id IS NULL OR stat_name IS NULL OR count(*) OVER (PARTITION BY creature_id, stat_name) > 1,
        false, creature_id, false, length(stat_name) > 50
    FROM creature_stats
    UNION ALL
    SELECT 'creature_abilities',
        creature_id IS NULL OR ability_id IS NULL OR slot IS NULL
            OR count(*) OVER (PARTITION BY creature_id, ability_id, slot) > 1,
        false, creature_id, false, length(ability_name) > 100
    FROM creature_abilities
    UNION ALL
    SELECT 'creature_moves',
        creature_id IS NULL OR move_id IS NULL OR learn_method IS NULL
            OR count(*) OVER (PARTITION BY creature_id, move_id, learn_method) > 1,
        false, creature_id, false, length(move_name) > 100 OR length(learn_method) > 50
    FROM creature_moves
    UNION ALL
    SELECT 'usage_stats', usage_id IS NULL OR count(*) OVER (PARTITION BY usage_id) > 1,
        count(creature_name || format_name || month_year)
            OVER (PARTITION BY creature_name, format_name, month_year) > 1,
        NULL, false, length(creature_name) > 100 OR length(format_name) > 50 OR length(month_year) > 7
    FROM usage_stats
    UNION ALL
    SELECT 'team_compositions', team_id IS NULL OR count(*) OVER (PARTITION BY team_id) > 1,
        count(team_hash) OVER (PARTITION BY team_hash) > 1, NULL, false,
        length(team_hash) > 64 OR length(format_name) > 50 OR greatest(length(member_1), length(member_2),
            length(member_3), length(member_4), length(member_5), length(member_6)) > 100
    FROM team_compositions
)
SELECT table_name, count(bad_key) AS row_count,
    count(*) FILTER (bad_key) AS key_violations,
    count(*) FILTER (clashes) AS unique_violations,
    count(bad_key) FILTER (starts_with(table_name, 'creature_') AND creature_id IS NULL) AS orphan_rows,
    count(*) FILTER (lacks_value) AS null_violations,
    count(*) FILTER (is_overlong) AS overlong_rows
FROM unnest(['creatures', 'creature_types', 'creature_stats', 'creature_abilities', 'creature_moves',
        'usage_stats', 'team_compositions']) audited(table_name)
    LEFT JOIN flags USING (table_name)
    LEFT JOIN (SELECT DISTINCT creature_id FROM creatures) ON parent = creature_id
GROUP BY table_name
