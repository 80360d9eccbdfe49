-- Whether each fetch is accepted, invalid or undecodable.
SELECT DISTINCT fetch_id,
    CASE WHEN creature_id IS NOT NULL THEN 'accepted'
        WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN 'invalid'
        ELSE 'undecodable' END AS verdict,
    creature_id
FROM creature_docs LEFT JOIN {{accepted_documents}} USING (fetch_id)
