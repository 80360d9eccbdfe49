-- Means and score per primary type and format. Rounding is done on whole numbers, to be exact.
WITH totals AS (
    SELECT primary_type, format_name,
        count(*) AS creature_count,
        ((sum(usage_percentage) * 200000000)::HUGEINT + count(*)) // (2 * count(*)) AS usage_e8,
        max(usage_percentage) AS max_usage,
        sum((viability_score * 100)::HUGEINT) AS viability_e2,
        count(viability_score)::HUGEINT AS ranked,
        sum(creature.total_stats::HUGEINT) AS stats,
        count(creature.total_stats)::HUGEINT AS measured
    FROM {{usage_facts}} JOIN {{creature_dimension}} creature USING (creature_id)
    GROUP BY ALL
), fractions AS (
    SELECT *,
        4 * usage_e8 * ranked * measured + 3000000 * viability_e2 * measured
            + 50000000 * stats * ranked AS above,
        10000000 * ranked * measured AS below
    FROM totals
)
SELECT primary_type, format_name, creature_count,
    (usage_e8 * 0.00000001)::DECIMAL(12, 8) AS avg_usage,
    viability_e2 / (100 * ranked) AS avg_viability,
    max_usage,
    stats / measured AS avg_base_stats,
    sign(above) * ((2 * abs(above) + below) // (2 * below)) / 100 AS type_meta_score
FROM fractions
