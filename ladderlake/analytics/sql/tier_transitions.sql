-- Moves between usage tiers per format.
WITH moves AS (
    SELECT format_name, [
        CASE WHEN used IS NULL THEN 'Unlisted' WHEN used >= 20 THEN 'S-Tier' WHEN used >= 10 THEN 'A-Tier'
            WHEN used >= 5 THEN 'B-Tier' WHEN used >= 1 THEN 'C-Tier' ELSE 'D-Tier' END
        FOR used IN [previous_usage, usage_percentage]
    ] AS tiers, tiers[1] AS from_tier, tiers[2] AS to_tier
    FROM {{monthly_steps}}
)
SELECT format_name, from_tier, to_tier, count(*) AS move_count,
    count(*) / sum(count(*)) OVER (PARTITION BY format_name, from_tier) AS move_share
FROM moves
GROUP BY format_name, from_tier, to_tier
