-- One row per team and distinct, non-empty cleaned member name.
SELECT DISTINCT * FROM (
    SELECT * EXCLUDE (slots), regexp_replace(lower(unnest(slots)), '[^a-z0-9-]', '', 'g') AS creature_name
    FROM {{formatted_teams}}
)
WHERE creature_name <> ''
