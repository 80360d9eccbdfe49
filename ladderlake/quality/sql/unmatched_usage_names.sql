-- Ranked names without a creature, and the creatures that match them once hyphens are removed.
WITH catalog AS {{creature_dimension}}, unmatched AS (
    SELECT creature_name, count(*) AS row_count, count(DISTINCT spelling) AS spellings,
        max(usage_percentage) AS max_usage
    FROM {{clean_usage}} ANTI JOIN catalog ON creature_name = name_clean
    GROUP BY creature_name
)
SELECT unmatched.*, count(creature_id) AS candidates, min(creature_id) AS suggested_id
FROM unmatched LEFT JOIN catalog ON replace(creature_name, '-', '') = replace(name_clean, '-', '')
GROUP BY ALL
