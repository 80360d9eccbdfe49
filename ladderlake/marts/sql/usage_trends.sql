-- Monthly means of the facts ranked 20 or better, each compared with the preceding row.
WITH means AS (
    SELECT creature_name, format_name, month_year,
        (((sum(usage_percentage) * 200000000)::HUGEINT + count(*)) // (2 * count(*))
            * 0.00000001)::DECIMAL(12, 8) AS usage_percentage,
        avg(rank_position) AS rank_position,
        avg(viability_score::DECIMAL(14, 2)) AS viability_score
    FROM {{usage_facts}}
    WHERE rank_position <= 20
    GROUP BY ALL
)
SELECT *,
    lag(usage_percentage) OVER history AS previous_usage,
    lag(rank_position) OVER history AS previous_rank,
    coalesce(usage_percentage - previous_usage, 0)::DOUBLE AS usage_trend,
    coalesce(previous_rank - rank_position, 0) AS rank_trend,
    CASE WHEN usage_trend > 0.5 THEN 'Rising' WHEN usage_trend < -0.5 THEN 'Falling'
        ELSE 'Stable' END AS trend_direction
FROM means
WINDOW history AS (PARTITION BY creature_name, format_name ORDER BY month_year NULLS FIRST)
