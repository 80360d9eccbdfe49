-- Mean valid usage per cleaned name, upper-cased format and real month.
SELECT creature_name, format_name, month_year,
    12 * month_year[:4]::INTEGER + month_year[6:]::INTEGER AS month_number,
    (((sum(usage_percentage) * 200000000)::HUGEINT + count(*)) // (2 * count(*))
        * 0.00000001)::DECIMAL(12, 8) AS usage_percentage
FROM {{clean_usage}}
WHERE regexp_full_match(month_year, '[0-9]{4}-(0[1-9]|1[0-2])')
GROUP BY creature_name, format_name, month_year
