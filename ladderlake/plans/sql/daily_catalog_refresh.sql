-- The report of the daily run.
WITH loaded_creatures AS {{creature_upsert}}, loaded_types AS {{type_rows_replace}},
gate AS (
    SELECT count(*) AS creature_count,
        least(count(height), count(weight)) / nullif(count(*), 0) AS completeness,
        count(*) FILTER (creature_name IS NULL OR creature_name = '') AS empty_names,
        creature_count > 0 AND completeness >= 0.9 AND empty_names = 0 AS passed
    FROM loaded_creatures
), summary AS (
    WITH creatures AS (FROM loaded_creatures), creature_types AS (FROM loaded_types)
    FROM {{daily_summary}}
)
SELECT DATE '2026-01-12' AS run_date, gate.*, summary_rows, avg_height, avg_weight, unique_types
FROM gate LEFT JOIN summary ON passed
