-- The summary of a mart build.
SELECT *,
    (SELECT count(*) FROM {{type_scores}}) AS type_score_rows,
    (SELECT count(*) FROM {{usage_trends}}) AS trend_rows,
    (SELECT creature_name FROM {{top_by_viability}} WHERE place = 1) AS top_creature
FROM {{dimension_summary}} POSITIONAL JOIN {{fact_summary}}
