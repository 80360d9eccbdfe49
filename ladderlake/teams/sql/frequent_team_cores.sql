-- The sets of three to six members that at least five teams contain.
WITH RECURSIVE members AS MATERIALIZED {{team_members}},
subsets(team_id, format_name, all_teams, core, core_size, last_name) AS (
    SELECT team_id, format_name, all_teams, creature_name, 1, creature_name FROM members
    UNION ALL
    SELECT members.team_id, members.format_name, members.all_teams, core || ',' || creature_name,
        core_size + 1, creature_name
    FROM subsets JOIN members ON subsets.team_id = members.team_id AND creature_name > last_name
)
SELECT format_name, core, core_size, count(*) AS team_count, count(*) / max(all_teams) AS support
FROM subsets
WHERE core_size >= 3
GROUP BY ALL
HAVING count(*) >= 5
