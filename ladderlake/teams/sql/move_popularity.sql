-- Each format's ten moves with the most usage among their learners.
WITH learners AS (
    SELECT DISTINCT creature_id, move_id, min(move_name) OVER (PARTITION BY move_id) AS move_name
    FROM creature_moves
)
SELECT format_name,
    row_number() OVER (PARTITION BY format_name ORDER BY sum(usage_percentage) DESC, move_id)::INTEGER AS place,
    move_id, move_name, sum(usage_percentage)::DECIMAL(18, 4) AS total_usage,
    count(DISTINCT creature_id) AS learner_count
FROM {{usage_facts}} JOIN learners USING (creature_id)
GROUP BY format_name, move_id, move_name
QUALIFY place <= 10
