-- The ten most used creatures per format and month.
SELECT format_name, month_year,
    row_number() OVER (ranking ORDER BY usage_percentage DESC, creature_name)::INTEGER AS place,
    creature_name, usage_percentage,
    (max(usage_percentage) OVER ranking - usage_percentage)::DECIMAL(12, 8) AS gap_to_leader,
    count(*) OVER ranking AS listed_count
FROM {{monthly_entries}}
WINDOW ranking AS (PARTITION BY format_name, month_year)
QUALIFY place <= 10
