-- For each team with a free place, the three outsiders that share the most teams with its members.
WITH members AS (
    FROM {{team_members}} QUALIFY count(*) OVER (PARTITION BY team_id) < 6
), candidates AS (
    SELECT team_id, pairs.format_name, name_b AS creature_name,
        sum(team_count)::BIGINT AS score, count(*)::INTEGER AS partner_count
    FROM members JOIN {{teammate_pairs}} pairs ON members.format_name = pairs.format_name AND creature_name = name_a
    WHERE team_count >= 5
    GROUP BY team_id, pairs.format_name, name_b
)
SELECT team_id, row_number() OVER (PARTITION BY team_id ORDER BY score DESC, creature_name)::INTEGER AS place,
    format_name, creature_name, score, partner_count
FROM candidates ANTI JOIN members USING (team_id, creature_name)
QUALIFY place <= 3
