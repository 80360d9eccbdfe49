-- The facts' number, variety and mean usage.
SELECT count(*) AS usage_records, count(DISTINCT format_name) AS format_count,
    count(DISTINCT creature_name) AS ranked_creatures,
    round(100 * sum(usage_percentage) / count(*)) / 100 AS avg_usage
FROM {{usage_facts}}
