-- The number of rows of each raw table.
SELECT 'creatures' AS table_name, count(*) AS row_count FROM creatures
UNION ALL SELECT 'creature_types', count(*) FROM creature_types
UNION ALL SELECT 'creature_stats', count(*) FROM creature_stats
UNION ALL SELECT 'creature_abilities', count(*) FROM creature_abilities
UNION ALL SELECT 'usage_stats', count(*) FROM usage_stats
