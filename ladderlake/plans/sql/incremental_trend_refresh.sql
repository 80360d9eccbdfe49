-- The trend rows that differ before and after the landed reports are merged.
WITH merged AS {{usage_upsert}},
    earlier AS {{usage_trends}},
    later AS (WITH usage_stats AS (FROM merged) FROM {{usage_trends}})
SELECT coalesce(earlier.creature_name, later.creature_name) AS creature_name,
    coalesce(earlier.format_name, later.format_name) AS format_name,
    coalesce(earlier.month_year, later.month_year) AS month_year,
    CASE WHEN earlier.creature_name IS NULL THEN 'added' WHEN later.creature_name IS NULL THEN 'removed'
        ELSE 'changed' END AS change_kind,
    earlier.usage_percentage AS old_usage, later.usage_percentage AS new_usage,
    earlier.trend_direction AS old_direction, later.trend_direction AS new_direction
FROM earlier FULL JOIN later ON earlier.creature_name = later.creature_name
    AND earlier.format_name = later.format_name AND earlier.month_year IS NOT DISTINCT FROM later.month_year
WHERE earlier.usage_percentage IS DISTINCT FROM later.usage_percentage
    OR earlier.rank_position IS DISTINCT FROM later.rank_position
    OR earlier.previous_usage IS DISTINCT FROM later.previous_usage
    OR earlier.previous_rank IS DISTINCT FROM later.previous_rank
