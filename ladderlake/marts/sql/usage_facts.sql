-- Each valid usage row once per creature of its cleaned name, or once if there is none.
SELECT usage_id, creature_id, creature_name, format_name, month_year, usage_percentage, rank_position,
    coalesce(raw_count, 0) AS raw_count,
    CASE WHEN usage_percentage >= 20 THEN 'S-Tier' WHEN usage_percentage >= 10 THEN 'A-Tier'
        WHEN usage_percentage >= 5 THEN 'B-Tier' WHEN usage_percentage >= 1 THEN 'C-Tier'
        ELSE 'D-Tier' END AS usage_tier,
    round(0.3 * (100 - rank_position::BIGINT) + 0.7 * usage_percentage, 2)::DOUBLE AS viability_score,
    coalesce(generation, 0) AS generation,
    coalesce(stat_tier, 'Unknown') AS stat_tier,
    coalesce(total_stats, 0) AS total_stats,
    used.created_at,
    CASE WHEN usage_percentage >= 30 THEN 'Dominant' WHEN usage_percentage >= 20 THEN 'Popular'
        WHEN usage_percentage >= 10 THEN 'Viable' WHEN usage_percentage >= 5 THEN 'Niche'
        ELSE 'Rare' END AS meta_dominance,
    100 - rank_position::DOUBLE AS rank_percentile
FROM {{clean_usage}} used LEFT JOIN {{creature_dimension}} ON creature_name = name_clean
