-- Unbroken runs of months in a format's top 20.
WITH placings AS (
    SELECT *, 12 * month_year[:4]::INTEGER + month_year[6:]::INTEGER
        - dense_rank() OVER (PARTITION BY creature_name, format_name ORDER BY month_year) AS streak
    FROM {{clean_usage}}
    WHERE rank_position <= 20 AND regexp_full_match(month_year, '[0-9]{4}-(0[1-9]|1[0-2])')
)
SELECT creature_name, format_name, min(month_year) AS first_month, max(month_year) AS last_month,
    count(DISTINCT month_year)::INTEGER AS month_count, min(rank_position) AS best_rank,
    max(usage_percentage) AS peak_usage
FROM placings
GROUP BY creature_name, format_name, streak
