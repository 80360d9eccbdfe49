-- How diverse and how centralised usage is.
SELECT count(*) AS fact_count,
    count(*) FILTER (usage_percentage >= 10) AS high_count,
    count(*) FILTER (usage_percentage >= 5 AND usage_percentage < 10) AS medium_count,
    100 * (3 * high_count + 2 * medium_count) / nullif(fact_count, 0) AS diversity_score,
    CASE WHEN diversity_score > 60 THEN 'healthy' WHEN diversity_score < 30 THEN 'stale' END AS verdict,
    high_count / nullif(fact_count, 0) AS high_share,
    CASE WHEN high_share < 0.1 THEN 'centralized' WHEN high_share >= 0.1 THEN 'diverse' END AS concentration
FROM {{usage_facts}}
