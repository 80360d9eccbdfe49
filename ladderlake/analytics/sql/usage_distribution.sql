-- The distribution of usage over all facts.
SELECT count(*) AS fact_count, avg(usage_percentage) AS mean_usage, stddev_samp(used) AS stddev_usage,
    min(used) AS min_usage, quantile_cont(used, 0.25) AS p25, quantile_cont(used, 0.5) AS median_usage,
    quantile_cont(used, 0.75) AS p75, quantile_cont(used, 0.99) AS p99, max(used) AS max_usage
FROM (SELECT usage_percentage, usage_percentage::DOUBLE AS used FROM {{usage_facts}})
