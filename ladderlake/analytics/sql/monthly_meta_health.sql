-- Distribution and diversity per format and month.
SELECT format_name, month_year, count(*) AS fact_count, avg(usage_percentage) AS mean_usage,
    quantile_cont(usage_percentage::DOUBLE, 0.5) AS median_usage,
    quantile_cont(usage_percentage::DOUBLE, 0.99) AS p99,
    count(*) FILTER (usage_percentage >= 10) AS high_count,
    count(*) FILTER (usage_percentage >= 5 AND usage_percentage < 10) AS medium_count,
    100 * (3 * high_count + 2 * medium_count) / fact_count AS diversity_score,
    CASE WHEN diversity_score > 60 THEN 'healthy' WHEN diversity_score < 30 THEN 'stale' END AS verdict
FROM {{usage_facts}}
GROUP BY format_name, month_year
