-- Each ranked name's reach and peak.
SELECT creature_name, count(*) AS entry_count, count(DISTINCT format_name) AS format_count,
    count(DISTINCT month_year) AS month_count, min(month_year) AS first_month, max(month_year) AS last_month,
    count(DISTINCT format_name) FILTER (usage_percentage >= 10) AS viable_formats,
    max(usage_percentage) AS peak_usage,
    first(format_name ORDER BY usage_percentage DESC, month_year, format_name) AS peak_format,
    first(month_year ORDER BY usage_percentage DESC, month_year, format_name) AS peak_month
FROM {{monthly_entries}}
GROUP BY creature_name
