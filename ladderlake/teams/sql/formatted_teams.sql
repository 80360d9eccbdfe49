-- The teams that have a format, each with the number of teams of that format.
SELECT team_id, upper(format_name) AS format_name, strftime(created_at, '%Y-%m') AS month_year, rating,
    coalesce(wins, 0)::BIGINT AS won, won + coalesce(losses, 0) AS played,
    [member_1, member_2, member_3, member_4, member_5, member_6] AS slots,
    count(*) OVER (PARTITION BY upper(format_name)) AS all_teams
FROM team_compositions
WHERE format_name IS NOT NULL
