-- The usage table after all stored reports are merged in.
WITH latest AS {{latest_rankings}}
SELECT usage_stats.* FROM usage_stats ANTI JOIN latest USING (creature_name, format_name, month_year)
UNION ALL
SELECT usage_id, latest.* EXCLUDE (first_arrival)
FROM latest JOIN usage_stats USING (creature_name, format_name, month_year)
UNION ALL
SELECT (SELECT coalesce(max(usage_id), 0) FROM usage_stats) + row_number() OVER (ORDER BY first_arrival),
    latest.* EXCLUDE (first_arrival)
FROM latest ANTI JOIN usage_stats USING (creature_name, format_name, month_year)
