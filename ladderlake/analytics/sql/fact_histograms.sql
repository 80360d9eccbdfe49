-- Equal-width bins of usage and viability.
WITH facts AS {{usage_facts}}, measured(measure, bins, amount) AS (
    SELECT 'usage', 30, usage_percentage::DECIMAL(20, 4) FROM facts
    UNION ALL
    SELECT 'viability', 20, viability_score::DECIMAL(20, 2) FROM facts WHERE viability_score IS NOT NULL
), ranges AS (
    SELECT measure, bins, avg(amount) AS measure_mean,
        min(amount) - if(min(amount) = max(amount), 0.5, 0) AS low,
        if(min(amount) = max(amount), 1, max(amount) - min(amount)) AS span,
        unnest(generate_series(1, bins))::INTEGER AS bin_number
    FROM measured
    GROUP BY measure, bins
)
SELECT measure, bin_number,
    (low * bins + span * (bin_number - 1)) / bins AS lower_edge,
    (low * bins + span * bin_number) / bins AS upper_edge,
    count(*) FILTER ((amount - low) * bins >= span * (bin_number - 1)
        AND ((amount - low) * bins < span * bin_number OR bin_number = bins)) AS fact_count,
    measure_mean
FROM ranges JOIN measured USING (measure, bins)
GROUP BY ALL
