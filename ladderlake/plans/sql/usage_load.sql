-- The report of a load of the main formats' three newest months.
WITH pairs AS (
    SELECT *, month_year || '/' || format_name || '-1695.txt' AS file_path
    FROM {{report_manifest}}
    WHERE recency <= 3
), wanted AS (
    SELECT * FROM usage_reports SEMI JOIN pairs USING (file_path)
), merged AS (
    WITH usage_reports AS (FROM wanted) FROM {{usage_upsert}}
), outcome AS (
    SELECT count(*) AS attempted, count(*) FILTER (succeeded) AS succeeded FROM pairs
), size AS (
    WITH usage_stats AS (FROM merged) FROM {{usage_cardinality}}
)
SELECT outcome.*, 100 * succeeded / attempted AS success_percent, size.*,
    total_records - (SELECT count(*) FROM usage_stats) AS new_records,
    succeeded > 0 AND total_records > 100 AS is_complete
FROM outcome POSITIONAL JOIN size
