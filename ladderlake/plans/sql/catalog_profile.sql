-- The type rows of each type name.
SELECT type_name, count(*) AS creature_count FROM creature_types GROUP BY type_name
