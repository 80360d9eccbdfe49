-- Each fact paired with every creature of its name, and that creature's twelve features.
SELECT usage_id, fact.creature_id AS fact_creature_id, paired.creature_id, usage_percentage::DOUBLE AS label,
    coalesce(paired.total_stats, 0) AS total_stats,
    coalesce(hp, 0) AS hp, coalesce(attack, 0) AS attack, coalesce(defense, 0) AS defense,
    coalesce(special_attack, 0) AS special_attack, coalesce(special_defense, 0) AS special_defense,
    coalesce(speed, 0) AS speed, paired.generation,
    (dense_rank() OVER (ORDER BY primary_type NULLS LAST) - 1)::INTEGER AS type_encoded,
    coalesce((attack + special_attack) / nullif(paired.total_stats, 0), 0) AS offensive_ratio,
    coalesce((hp + defense + special_defense) / nullif(paired.total_stats, 0), 0) AS defensive_ratio,
    coalesce(speed / nullif(paired.total_stats, 0), 0) AS speed_ratio
FROM {{usage_facts}} fact JOIN {{creature_dimension}} paired ON creature_name = name_clean
