-- The creatures that chains of strong pairs connect.
WITH RECURSIVE links AS MATERIALIZED (
    SELECT * FROM {{teammate_pairs}} WHERE team_count >= 5 AND 2 * observed >= 3 * expected
), reachable(format_name, creature_name, link_count, reached) AS (
    SELECT format_name, name_a, count(*), name_a FROM links GROUP BY format_name, name_a
    UNION
    SELECT links.format_name, creature_name, link_count, name_b
    FROM reachable JOIN links ON reachable.format_name = links.format_name AND reached = name_a
)
SELECT format_name, creature_name, link_count, min(reached) AS group_name, count(*) AS group_size
FROM reachable
GROUP BY ALL
