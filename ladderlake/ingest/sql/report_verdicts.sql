-- Whether each report can be stored whole.
WITH parsed AS (
    SELECT report_id, count(*) AS kept,
        bool_or(length(creature_name) > 100 OR abs(round(usage_percentage, 4)) >= 10000) AS is_unfit
    FROM {{report_rows}}
    GROUP BY report_id
)
SELECT DISTINCT report_id, file_path, coalesce(kept, 0) AS parsed_rows,
    CASE WHEN NOT regexp_full_match(file_path, '[0-9]{4}-[0-9]{2}/[^/]+-1695\.txt') THEN 'ignored'
        WHEN report_text IS NULL THEN 'absent'
        WHEN kept IS NULL THEN 'empty'
        WHEN length(file_path[9:-10]) > 50 OR is_unfit THEN 'rejected'
        ELSE 'stored' END AS verdict
FROM usage_reports LEFT JOIN parsed USING (report_id)
