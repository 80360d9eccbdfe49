-- What the landed reports would add to and revise in each format and month.
SELECT format_name, month_year,
    count(*) FILTER (usage_id IS NULL) AS inserted,
    count(*) FILTER (fetched_at IS NULL) AS omitted,
    count(*) FILTER (stored.usage_percentage = latest.usage_percentage
        AND stored.rank_position = latest.rank_position AND stored.raw_count = latest.raw_count) AS unchanged,
    count(*) - inserted - omitted - unchanged AS revised,
    max(abs(stored.usage_percentage - latest.usage_percentage))::DECIMAL(9, 4) AS largest_change
FROM usage_stats stored FULL JOIN {{latest_rankings}} latest USING (creature_name, format_name, month_year)
GROUP BY format_name, month_year
HAVING count(fetched_at) > 0
