-- The usage rows that cleaning drops.
SELECT usage_id, creature_name, format_name, month_year, usage_percentage,
    CASE WHEN creature_name IS NULL THEN 'null_name' WHEN format_name IS NULL THEN 'null_format'
        WHEN usage_percentage IS NULL THEN 'null_usage' WHEN usage_percentage < 0 THEN 'below_zero'
        ELSE 'above_hundred' END AS reason
FROM usage_stats ANTI JOIN {{clean_usage}} USING (usage_id)
