-- The usage table's rows and distinct names, formats and months.
SELECT count(*) AS total_records, count(DISTINCT creature_name) AS unique_creatures,
    count(DISTINCT format_name) AS unique_formats, count(DISTINCT month_year) AS unique_months
FROM usage_stats
