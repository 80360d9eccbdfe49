-- How much each ranking changed from the month before.
SELECT format_name, month_year,
    count(*) - count(previous_usage) AS entrants,
    count(*) - count(usage_percentage) AS leavers,
    count(previous_usage + usage_percentage) AS stayers,
    sum(abs(coalesce(usage_percentage, 0) - coalesce(previous_usage, 0)))::DECIMAL(22, 8) AS usage_shift
FROM {{monthly_steps}}
GROUP BY format_name, month_year
