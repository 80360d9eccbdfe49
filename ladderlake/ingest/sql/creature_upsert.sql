-- The creature table after a load.
WITH latest AS {{latest_documents}}
SELECT creatures.* FROM creatures ANTI JOIN latest USING (creature_id)
UNION ALL
SELECT latest.creature_id, doc ->> '$.name', (doc ->> '$.height')::INTEGER, (doc ->> '$.weight')::INTEGER,
    (doc ->> '$.base_experience')::INTEGER, (doc ->> '$.order')::INTEGER,
    (doc ->> '$.is_default')::BOOLEAN,
    CASE WHEN creatures.creature_id IS NULL THEN first_fetched_at ELSE created_at END
FROM latest LEFT JOIN creatures ON latest.creature_id = creatures.creature_id
