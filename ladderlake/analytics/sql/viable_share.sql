-- High-usage rows per hundred distinct names.
SELECT count(*) FILTER (usage_percentage >= 10) AS high_usage_rows,
    count(DISTINCT creature_name) AS unique_creatures,
    100 * high_usage_rows / nullif(unique_creatures, 0) AS viable_share
FROM usage_stats
