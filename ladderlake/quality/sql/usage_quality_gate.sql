-- The four checks of the usage table, and three figures that only inform.
SELECT 'total_records' AS check_name, count(*)::DOUBLE AS observed, 100::DOUBLE AS threshold,
    count(*) >= 100 AS passed
FROM usage_stats
UNION ALL
SELECT 'unique_creatures', count(DISTINCT creature_name) AS names, 50, names >= 50 FROM usage_stats
UNION ALL
SELECT 'max_usage', max(usage_percentage) AS most, 100, coalesce(most > 0 AND most <= 100, false)
FROM usage_stats
UNION ALL
SELECT 'min_usage', min(usage_percentage) AS lowest, 0, coalesce(lowest >= 0, false) FROM usage_stats
UNION ALL
SELECT 'unique_formats', count(DISTINCT format_name), NULL, true FROM usage_stats
UNION ALL
SELECT 'avg_usage', avg(usage_percentage), NULL, true FROM usage_stats
UNION ALL
SELECT 'recent_records', count(*), NULL, true FROM usage_stats WHERE created_at >= TIMESTAMP '2025-12-07'
