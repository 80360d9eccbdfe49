-- Cleaned names that several creatures share.
WITH shared AS (
    SELECT name_clean, list(creature_id ORDER BY creature_id) AS creature_ids, count(*) AS creature_count
    FROM {{creature_dimension}}
    GROUP BY name_clean
    HAVING count(*) > 1
)
SELECT shared.*, count(usage_id) AS usage_rows, usage_rows * (creature_count - 1) AS extra_facts
FROM shared LEFT JOIN {{clean_usage}} ON name_clean = creature_name
GROUP BY name_clean, creature_ids, creature_count
