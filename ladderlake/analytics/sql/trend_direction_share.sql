-- The share of trend rows per direction.
SELECT trend_direction, count(*) AS trend_count, 100 * count(*) / sum(count(*)) OVER () AS share_percent
FROM {{usage_trends}}
GROUP BY trend_direction
