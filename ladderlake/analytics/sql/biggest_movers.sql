-- The three steepest risers and fallers per format and month.
WITH moves AS (
    SELECT *, (usage_percentage - previous_usage)::DECIMAL(12, 8) AS usage_change,
        if(usage_change > 0, 'Rising', 'Falling') AS trend_direction
    FROM {{monthly_steps}}
    WHERE abs(usage_percentage - previous_usage) > 0.5
)
SELECT format_name, month_year, trend_direction,
    row_number() OVER (PARTITION BY format_name, month_year, trend_direction
        ORDER BY abs(usage_change) DESC, creature_name)::INTEGER AS place,
    creature_name, previous_usage, usage_percentage, usage_change
FROM moves
QUALIFY place <= 3
