-- Win rates and ratings by the number of types that a team covers.
WITH matches AS (
    SELECT team_id, creature_id, unnest([primary_type, secondary_type]) AS type_name
    FROM {{team_members}} LEFT JOIN {{creature_dimension}} ON creature_name = name_clean
), covered AS (
    SELECT team_id, count(DISTINCT type_name) AS types, bool_or(creature_id IS NULL) AS is_incomplete
    FROM matches
    GROUP BY team_id
)
SELECT format_name, coalesce(types, 0)::INTEGER AS type_count, count(*) AS team_count,
    sum(won) / nullif(sum(played), 0) AS win_rate, avg(rating) AS avg_rating,
    count(*) FILTER (is_incomplete) AS incomplete_teams
FROM {{formatted_teams}} LEFT JOIN covered USING (team_id)
GROUP BY ALL
