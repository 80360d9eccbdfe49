-- All pairs of a fact and a creature of its name, in 30 by 30 cells of total stats and usage.
WITH points AS (
    SELECT (paired.total_stats * 10000)::BIGINT AS x, (usage_percentage * 10000)::BIGINT AS y
    FROM {{usage_facts}} JOIN {{creature_dimension}} paired ON creature_name = name_clean
    WHERE paired.total_stats IS NOT NULL
), axes AS (
    SELECT min(x) - if(min(x) = max(x), 5000, 0) AS x_low, if(min(x) = max(x), 10000, max(x) - min(x)) AS x_span,
        min(y) - if(min(y) = max(y), 5000, 0) AS y_low, if(min(y) = max(y), 10000, max(y) - min(y)) AS y_span
    FROM points
), binned AS (
    SELECT axes.*, least((x - x_low) * 30 // x_span + 1, 30)::INTEGER AS stats_bin,
        least((y - y_low) * 30 // y_span + 1, 30)::INTEGER AS usage_bin
    FROM points, axes
)
SELECT stats_bin, usage_bin,
    (x_low + x_span * (stats_bin - 1) / 30) / 10000 AS stats_lower, (x_low + x_span * stats_bin / 30) / 10000 AS stats_upper,
    (y_low + y_span * (usage_bin - 1) / 30) / 10000 AS usage_lower, (y_low + y_span * usage_bin / 30) / 10000 AS usage_upper,
    count(*) AS pair_count
FROM binned
GROUP BY ALL
