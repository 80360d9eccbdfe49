-- Total stats against usage, over all pairs of a fact and a creature of its name.
SELECT count(*) AS pair_count,
    CASE WHEN count(DISTINCT paired.total_stats) > 1 AND count(DISTINCT usage_percentage) > 1
        THEN corr(paired.total_stats, usage_percentage) END AS correlation
FROM {{usage_facts}} JOIN {{creature_dimension}} paired ON creature_name = name_clean
WHERE paired.total_stats IS NOT NULL
