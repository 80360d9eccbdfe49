-- Attempts and successes per feed and day.
WITH fetches AS (
    SELECT 'documents' AS feed, fetch_id, fetched_at, verdict = 'accepted' AS is_success,
        payload IS NULL AS is_absent
    FROM creature_docs JOIN {{document_verdicts}} USING (fetch_id)
    UNION
    SELECT 'reports', report_id, fetched_at, verdict = 'stored', report_text IS NULL
    FROM usage_reports JOIN {{report_verdicts}} USING (report_id)
    WHERE verdict <> 'ignored'
)
SELECT feed, fetched_at::DATE AS fetch_date, count(*) AS attempted, count(*) FILTER (is_success) AS succeeded,
    count(*) FILTER (is_absent) AS absent, 100 * succeeded / attempted AS success_percent
FROM fetches
GROUP BY feed, fetch_date
