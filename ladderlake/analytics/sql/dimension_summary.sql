-- The dimension's size, variety and mean total stats.
SELECT count(*) AS total_creatures, count(DISTINCT primary_type) AS unique_types,
    count(DISTINCT generation) AS generations,
    round(100 * sum(total_stats) / count(total_stats)) / 100 AS avg_total_stats
FROM {{creature_dimension}}
