-- The newest accepted document of each creature, and the time of its first.
SELECT creature_id, doc, min(fetched_at) OVER (PARTITION BY creature_id) AS first_fetched_at
FROM {{accepted_documents}}
QUALIFY row_number() OVER (PARTITION BY creature_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
