-- The facts with their surrogate keys.
SELECT row_number() OVER (ORDER BY usage_id, creature_id) AS usage_key, usage_id, creature_key,
    CASE WHEN regexp_full_match(month_year, '202[0-5]-(0[1-9]|1[0-2])')
        THEN (replace(month_year, '-', '') || '01')::INTEGER END AS date_key,
    format_name, usage_percentage, rank_position, raw_count, viability_score
FROM {{usage_facts}}
    LEFT JOIN (SELECT creature_id, row_number() OVER (ORDER BY creature_id) AS creature_key FROM creatures)
    USING (creature_id)
