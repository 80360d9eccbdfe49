-- Every stored top-five placing, with its name capitalised letter by letter.
SELECT row_number() OVER (ORDER BY usage_percentage DESC, usage_id) AS place, usage_id,
    CASE WHEN creature_name = '' THEN '' ELSE array_to_string([
        if(regexp_matches(left(creature_name, i - 1), '[\p{Lu}\p{Ll}\p{Lt}]$'),
            lower(creature_name[i]), upper(creature_name[i]))
        FOR i IN generate_series(1, length(creature_name))
    ], '') END AS display_name,
    format_name, month_year, usage_percentage, rank_position
FROM usage_stats
WHERE rank_position <= 5
