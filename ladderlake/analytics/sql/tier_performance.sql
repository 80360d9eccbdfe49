-- Facts per format and stat tier, with subtotals.
SELECT CASE WHEN format_name IS NULL AND stat_tier IS NULL THEN 'all' WHEN format_name IS NULL THEN 'tier'
        WHEN stat_tier IS NULL THEN 'format' ELSE 'format_tier' END AS grain,
    format_name, stat_tier, count(*) AS fact_count, count(DISTINCT creature_name) AS name_count,
    count(*) FILTER (usage_percentage >= 10) AS high_count,
    (((sum(usage_percentage) * 200000000)::HUGEINT + count(*)) // (2 * count(*))
        * 0.00000001)::DECIMAL(12, 8) AS avg_usage,
    avg(viability_score::DECIMAL(14, 2)) AS avg_viability
FROM {{usage_facts}}
GROUP BY CUBE (format_name, stat_tier)
HAVING count(*) > 0
