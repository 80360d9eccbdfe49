-- Weighted PageRank over teammates, after 20 iterations.
WITH RECURSIVE arcs AS MATERIALIZED (
    SELECT *, team_count / sum(team_count) OVER (PARTITION BY format_name, name_a) AS portion
    FROM {{teammate_pairs}}
), scores(iteration, format_name, creature_name, names, teammate_count, centrality) AS (
    SELECT 0, format_name, name_a, count(*) OVER (PARTITION BY format_name) AS names, count(*), 1 / names
    FROM arcs
    GROUP BY format_name, name_a
    UNION ALL
    SELECT iteration + 1, arcs.format_name, name_b, names, count(*),
        0.15 / names + 0.85 * sum(centrality * portion)
    FROM scores JOIN arcs ON scores.format_name = arcs.format_name AND creature_name = name_a
    WHERE iteration < 20
    GROUP BY iteration, arcs.format_name, name_b, names
)
SELECT format_name, creature_name, teammate_count, centrality FROM scores WHERE iteration = 20
