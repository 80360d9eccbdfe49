-- What has landed for every main format and published month.
WITH expected AS (
    SELECT unnest(['gen9ou', 'gen9uu', 'gen9ru', 'gen9nu', 'gen9vgc2024']) AS format_name, *
    FROM {{published_months}}
), landed AS (
    SELECT * FROM {{report_verdicts}}
        JOIN (SELECT DISTINCT report_id, fetched_at FROM usage_reports) USING (report_id)
)
SELECT format_name, month_year, recency,
    count(report_id) AS fetch_count,
    count(*) FILTER (verdict = 'stored') AS stored_count,
    stored_count > 0 AS succeeded,
    coalesce(last(parsed_rows ORDER BY fetched_at, report_id) FILTER (verdict = 'stored'), 0) AS latest_rows
FROM expected LEFT JOIN landed ON file_path = month_year || '/' || format_name || '-1695.txt'
GROUP BY format_name, month_year, recency
