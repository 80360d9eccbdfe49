-- Each report's figures for a name, where they differ from those stored or reported just before.
WITH versions AS (
    SELECT NULL::BIGINT AS report_id, creature_name, format_name, month_year, NULL::TIMESTAMP AS fetched_at,
        usage_percentage AS usage, rank_position, raw_count
    FROM usage_stats
    QUALIFY row_number() OVER (PARTITION BY creature_name, format_name, month_year ORDER BY usage_id) = 1
    UNION ALL
    SELECT report_id, creature_name, format_name, month_year, fetched_at,
        round(usage_percentage, 4)::DECIMAL(8, 4), rank_position, raw_count
    FROM {{report_rows}}
        JOIN {{report_verdicts}} USING (report_id)
        JOIN (SELECT DISTINCT report_id, fetched_at FROM usage_reports) USING (report_id)
    WHERE verdict = 'stored'
    QUALIFY row_number() OVER (PARTITION BY report_id, creature_name ORDER BY line_number DESC) = 1
)
SELECT report_id, creature_name, format_name, month_year, fetched_at,
    lag(usage) OVER history AS old_usage, usage AS new_usage,
    lag(rank_position) OVER history AS old_rank, rank_position AS new_rank,
    lag(raw_count) OVER history AS old_count, raw_count AS new_count
FROM versions
WINDOW history AS (PARTITION BY creature_name, format_name, month_year ORDER BY fetched_at NULLS FIRST, report_id)
QUALIFY row_number() OVER history > 1 AND (
    old_usage IS DISTINCT FROM new_usage OR old_rank IS DISTINCT FROM new_rank OR old_count IS DISTINCT FROM new_count
)
