-- The report of the weekly run.
WITH wanted AS (
    SELECT * FROM usage_reports
    WHERE file_path IN (SELECT month_year || '/gen9ou-1695.txt' FROM {{published_months}} WHERE recency <= 2)
), merged AS (
    WITH usage_reports AS (FROM wanted) FROM {{usage_upsert}}
)
SELECT count(*) AS total_records,
    count(DISTINCT creature_name) AS unique_creatures,
    count(*) FILTER (created_at >= TIMESTAMP '2026-01-11') AS recent_records,
    coalesce(total_records >= 100 AND unique_creatures >= 50 AND min(usage_percentage) >= 0
        AND max(usage_percentage) > 0 AND max(usage_percentage) <= 100, false) AS passed,
    CASE WHEN passed THEN count(*) FILTER (usage_percentage >= 10) END AS high_usage_rows,
    100 * high_usage_rows / unique_creatures AS viable_share,
    CASE WHEN NOT passed THEN NULL
        WHEN count(*) FILTER (rank_position <= 10) = 0 THEN 'Unknown'
        ELSE first(creature_name ORDER BY usage_percentage DESC, usage_id) FILTER (rank_position <= 10)
        END AS meta_leader
FROM merged
