-- Each creature after all documents, with the size of its child tables.
WITH types AS {{type_rows_replace}}, stats AS {{stat_rows_replace}}, abilities AS {{ability_rows_replace}}
SELECT *,
    (SELECT count(*) FROM types WHERE creature_id = loaded.creature_id) AS type_rows,
    (SELECT count(*) FROM stats WHERE creature_id = loaded.creature_id) AS stat_rows,
    (SELECT count(*) FROM abilities WHERE creature_id = loaded.creature_id) AS ability_rows,
    (SELECT coalesce(sum(base_stat), 0)::BIGINT FROM stats WHERE creature_id = loaded.creature_id)
        AS base_stat_sum
FROM {{creature_upsert}} loaded
