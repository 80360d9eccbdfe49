-- The pairs that share at least five teams.
SELECT format_name, name_a, name_b, team_count, win_rate, observed / expected AS lift
FROM {{teammate_pairs}}
WHERE name_a < name_b AND team_count >= 5
