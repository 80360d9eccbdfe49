-- Monthly rankings derived from the teams.
WITH totals AS (
    SELECT format_name, month_year, count(*) AS teams FROM {{formatted_teams}} GROUP BY ALL
)
SELECT format_name, month_year, creature_name, count(*) AS team_count,
    sum(won) / nullif(sum(played), 0) AS win_rate, 100 * count(*) / max(teams) AS usage_percentage,
    row_number() OVER (PARTITION BY format_name, month_year
        ORDER BY count(*) DESC, creature_name)::INTEGER AS rank_position
FROM {{team_members}} JOIN totals USING (format_name, month_year)
GROUP BY format_name, month_year, creature_name
