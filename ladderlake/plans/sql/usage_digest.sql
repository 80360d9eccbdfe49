-- The weekly digest of the stored usage.
WITH leading_rows AS (
    SELECT * FROM usage_stats WHERE rank_position <= 10 ORDER BY usage_percentage DESC, usage_id LIMIT 10
), top AS (
    SELECT coalesce(list(struct_pack(creature_name, format_name, usage_percentage, rank_position)
        ORDER BY usage_percentage DESC, usage_id), []) AS top_creatures
    FROM leading_rows
)
SELECT DATE '2026-01-12' AS analysis_date, top_creatures,
    (SELECT coalesce(list(struct_pack(format_name, row_count, avg_usage) ORDER BY place), [])
        FROM {{format_distribution}}) AS format_distribution,
    (SELECT count(*) FROM usage_stats WHERE usage_percentage >= 10) AS high_usage_rows,
    CASE WHEN len(top_creatures) = 0 THEN 'Unknown' ELSE top_creatures[1].creature_name END AS meta_leader
FROM top
