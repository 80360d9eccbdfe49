-- The pairs of moves with at least five learners in common.
WITH learned AS (
    SELECT creature_id, move_id, count(*) OVER (PARTITION BY move_id) AS learners
    FROM creature_moves
    GROUP BY creature_id, move_id
)
SELECT a.move_id AS move_a, b.move_id AS move_b, count(*) AS shared_learners,
    a.learners AS learners_a, b.learners AS learners_b,
    count(*) / (a.learners + b.learners - count(*)) AS overlap
FROM learned a JOIN learned b ON a.creature_id = b.creature_id AND a.move_id < b.move_id
GROUP BY a.move_id, b.move_id, a.learners, b.learners
HAVING count(*) >= 5
