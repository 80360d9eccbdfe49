-- The five most viable facts.
SELECT row_number() OVER (ORDER BY viability_score DESC, usage_id, creature_id)::INTEGER AS place,
    usage_id, creature_id, creature_name, format_name, usage_percentage, viability_score
FROM {{usage_facts}}
QUALIFY place <= 5
