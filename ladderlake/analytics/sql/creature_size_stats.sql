-- The catalogue's size, mean measures and id range.
SELECT count(*) AS creature_count, avg(height) AS avg_height, avg(weight) AS avg_weight,
    min(creature_id) AS min_id, max(creature_id) AS max_id
FROM creatures
