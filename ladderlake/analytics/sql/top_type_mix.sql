-- The primary types among the twenty highest-usage pairs of a fact and a creature of its name.
WITH top AS (
    SELECT primary_type
    FROM {{usage_facts}} fact LEFT JOIN {{creature_dimension}} paired ON creature_name = name_clean
    ORDER BY usage_percentage DESC, usage_id, fact.creature_id, paired.creature_id
    LIMIT 20
)
SELECT primary_type, count(*) AS row_count, 100 * count(*) / 20 AS share_percent,
    row_number() OVER (ORDER BY count(*) DESC, primary_type)::INTEGER AS place
FROM top
WHERE primary_type IS NOT NULL
GROUP BY primary_type
