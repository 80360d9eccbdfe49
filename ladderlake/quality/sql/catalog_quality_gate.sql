-- The three checks of the catalogue.
WITH measures AS (
    SELECT count(*) AS total, least(count(height), count(weight)) / nullif(count(*), 0) AS filled,
        count(*) FILTER (creature_name IS NULL OR creature_name = '') AS unnamed
    FROM creatures
)
SELECT 'row_count' AS check_name, total::DOUBLE AS observed, 1::DOUBLE AS threshold, total >= 1 AS passed
FROM measures
UNION ALL SELECT 'completeness', filled, 0.9, coalesce(filled >= 0.9, false) FROM measures
UNION ALL SELECT 'empty_names', unnamed, 0, unnamed = 0 FROM measures
