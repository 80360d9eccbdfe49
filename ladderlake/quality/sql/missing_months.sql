-- The months missing between each format's first and last.
WITH stored AS (
    SELECT DISTINCT upper(format_name) AS format_name, month_year
    FROM usage_stats
    WHERE format_name IS NOT NULL AND regexp_full_match(month_year, '[0-9]{4}-(0[1-9]|1[0-2])')
), spanned AS (
    SELECT format_name, strftime(unnest(generate_series(
        (min(month_year) || '-01')::DATE, (max(month_year) || '-01')::DATE, INTERVAL 1 MONTH
    )), '%Y-%m') AS month_year
    FROM stored
    GROUP BY format_name
)
SELECT hole.*,
    (SELECT max(month_year) FROM stored
        WHERE format_name = hole.format_name AND month_year < hole.month_year) AS previous_month,
    (SELECT min(month_year) FROM stored
        WHERE format_name = hole.format_name AND month_year > hole.month_year) AS next_month,
    EXISTS (FROM usage_reports WHERE report_text IS NOT NULL
        AND regexp_full_match(file_path, '[0-9]{4}-[0-9]{2}/[^/]+-1695\.txt')
        AND file_path[:7] = hole.month_year AND upper(file_path[9:-10]) = hole.format_name) AS has_landed
FROM (FROM spanned EXCEPT FROM stored) hole
