-- The five highest sums of base stats.
WITH totals AS (
    SELECT creature_id,
        CASE WHEN count(counted) = 6 THEN sum(counted)::DOUBLE END AS total_stats,
        max(counted::DOUBLE) FILTER (stat_name = 'hp') AS hp,
        max(counted::DOUBLE) FILTER (stat_name = 'attack') AS attack,
        max(counted::DOUBLE) FILTER (stat_name = 'defense') AS defense
    FROM (
        SELECT *, CASE WHEN stat_name IN ('hp', 'attack', 'defense', 'special-attack', 'special-defense', 'speed')
            THEN base_stat END AS counted
        FROM creature_stats
    )
    GROUP BY creature_id
)
SELECT row_number() OVER (ORDER BY total_stats DESC, creature_id)::INTEGER AS place, *
FROM totals
QUALIFY place <= 5
