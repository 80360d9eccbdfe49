-- Each format's facts by year and season.
SELECT format_name, month_year[:4]::INTEGER AS year,
    CASE WHEN month_year[6:] IN ('12', '01', '02') THEN 'Winter' WHEN month_year[6:] <= '05' THEN 'Spring'
        WHEN month_year[6:] <= '08' THEN 'Summer' ELSE 'Fall' END AS season,
    count(*) AS fact_count, count(DISTINCT month_year) AS month_count,
    count(DISTINCT creature_name) AS name_count,
    (((sum(usage_percentage) * 200000000)::HUGEINT + count(*)) // (2 * count(*))
        * 0.00000001)::DECIMAL(12, 8) AS avg_usage,
    sum(raw_count)::BIGINT AS total_raw_count
FROM {{usage_facts}}
WHERE regexp_full_match(month_year, '202[0-5]-(0[1-9]|1[0-2])')
GROUP BY ALL
