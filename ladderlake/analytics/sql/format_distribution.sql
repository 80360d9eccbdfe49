-- Rows and mean usage per format as stored.
SELECT format_name, row_count,
    ((2 * total_e8 + sign(total_e8) * measured) // (2 * measured) * 0.00000001)::DECIMAL(12, 8) AS avg_usage,
    row_number() OVER (ORDER BY row_count DESC, format_name)::INTEGER AS place
FROM (
    SELECT format_name, count(*) AS row_count, count(usage_percentage) AS measured,
        (sum(usage_percentage) * 100000000)::HUGEINT AS total_e8
    FROM usage_stats
    GROUP BY format_name
)
