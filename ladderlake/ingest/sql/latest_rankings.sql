-- The last line of the stored reports for each name, format and month.
WITH incoming AS (
    SELECT *, row_number() OVER (ORDER BY fetched_at, report_id, line_number) AS arrival
    FROM {{report_rows}}
        JOIN {{report_verdicts}} USING (report_id)
        JOIN (SELECT DISTINCT report_id, fetched_at FROM usage_reports) USING (report_id)
    WHERE verdict = 'stored'
)
SELECT creature_name, format_name, round(usage_percentage, 4)::DECIMAL(8, 4) AS usage_percentage,
    rank_position, month_year, raw_count, fetched_at, min(arrival) OVER same_key AS first_arrival
FROM incoming
WINDOW same_key AS (PARTITION BY creature_name, format_name, month_year)
QUALIFY arrival = max(arrival) OVER same_key
