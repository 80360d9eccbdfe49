-- The report of a load of all documents.
SELECT count(*) AS attempted,
    count(creature_id) AS succeeded,
    100 * succeeded / nullif(attempted, 0) AS success_percent,
    succeeded >= 151 AS is_complete,
    (SELECT count(*) FROM creatures) AS creatures_before,
    (SELECT count(*) FROM {{creature_upsert}}) AS creatures_after,
    (SELECT count(*) FROM {{type_rows_replace}}) AS type_rows,
    (SELECT count(*) FROM {{stat_rows_replace}}) AS stat_rows,
    (SELECT count(*) FROM {{ability_rows_replace}}) AS ability_rows
FROM {{document_verdicts}}
