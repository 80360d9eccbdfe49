-- Every two members that share a team, in both orders.
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY format_name, creature_name) AS appearances FROM {{team_members}}
)
SELECT a.format_name, a.creature_name AS name_a, b.creature_name AS name_b, count(*) AS team_count,
    sum(a.won) / nullif(sum(a.played), 0) AS win_rate,
    count(*) * max(a.all_teams) AS observed, max(a.appearances * b.appearances) AS expected
FROM members a JOIN members b ON a.team_id = b.team_id AND a.creature_name <> b.creature_name
GROUP BY ALL
