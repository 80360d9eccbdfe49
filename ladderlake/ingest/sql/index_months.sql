-- The month links of each page, for pages without scripts or markup inside attribute values.
WITH links AS (
    SELECT page_id,
        unnest(regexp_extract_all(
            regexp_replace(html, '(?s)<!--.*?-->', '', 'g'),
            '(?i)<a\s+(?:[^>]*\s)?href\s*=\s*["'']([0-9]{4}-[0-9]{2})/["'']',
            1
        )) AS month_year
    FROM (SELECT DISTINCT * FROM index_pages)
)
SELECT page_id, month_year, count(*) AS link_count,
    row_number() OVER (PARTITION BY page_id ORDER BY month_year DESC)::INTEGER AS recency
FROM links
GROUP BY page_id, month_year
