-- The facts, numbered in the order of their export.
SELECT row_number() OVER (ORDER BY usage_percentage DESC, usage_id, creature_id) AS place, *
FROM {{usage_facts}}
