-- Each primary type's share of the matched usage per format and month.
SELECT format_name, month_year, primary_type, count(*) AS fact_count,
    sum(usage_percentage)::DECIMAL(18, 4) AS total_usage,
    total_usage / nullif(sum(total_usage) OVER (PARTITION BY format_name, month_year), 0) AS usage_share
FROM {{usage_facts}} JOIN {{creature_dimension}} USING (creature_id)
GROUP BY format_name, month_year, primary_type
