-- Figures over each creature once per type row. Means are rounded on whole numbers, to be exact.
SELECT DATE '2026-01-12' AS run_date, count(DISTINCT creature_id) AS creature_count, count(*) AS summary_rows,
    nullif((200 * sum(height) + sign(sum(height)) * count(height)) // (2 * count(height)) * 0.01, 0)
        ::DECIMAL(12, 2) AS avg_height,
    nullif((200 * sum(weight) + sign(sum(weight)) * count(weight)) // (2 * count(weight)) * 0.01, 0)
        ::DECIMAL(12, 2) AS avg_weight,
    count(DISTINCT type_name) AS unique_types
FROM creatures LEFT JOIN creature_types USING (creature_id)
