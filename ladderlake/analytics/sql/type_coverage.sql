-- Primary types in ranked play and in the catalogue. A missing type counts as one.
WITH catalog AS {{creature_dimension}}, counts AS (
    SELECT (SELECT count(DISTINCT [primary_type]) FROM {{usage_facts}} LEFT JOIN catalog USING (creature_id))
            AS used_types,
        (SELECT count(DISTINCT [primary_type]) FROM catalog) AS catalog_types
)
SELECT *, 100 * used_types / nullif(catalog_types, 0) AS coverage_percent FROM counts
