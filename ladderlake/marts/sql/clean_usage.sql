-- Valid usage rows with cleaned names and upper-cased formats.
SELECT usage_id,
    regexp_replace(lower(stored.creature_name), '[^a-z0-9-]', '', 'g') AS creature_name,
    stored.creature_name AS spelling,
    upper(format_name) AS format_name,
    month_year, usage_percentage, rank_position, raw_count, created_at
FROM usage_stats stored
WHERE creature_name IS NOT NULL AND format_name IS NOT NULL AND usage_percentage BETWEEN 0 AND 100
