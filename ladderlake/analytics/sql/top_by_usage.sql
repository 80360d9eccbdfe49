-- The ten highest-usage facts.
SELECT row_number() OVER (ORDER BY usage_percentage DESC, usage_id, creature_id)::INTEGER AS place,
    usage_id, creature_id, creature_name, usage_percentage, rank_position, viability_score
FROM {{usage_facts}}
QUALIFY place <= 10
