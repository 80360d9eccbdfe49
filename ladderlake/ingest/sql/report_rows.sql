-- The well-formed ranking lines of every report.
WITH reports AS (
    SELECT DISTINCT report_id, file_path[9:-10] AS format_name, file_path[:7] AS month_year,
        string_split(report_text, chr(10)) AS pieces
    FROM usage_reports
    WHERE regexp_full_match(file_path, '[0-9]{4}-[0-9]{2}/[^/]+-1695\.txt')
), lines AS (
    SELECT report_id, format_name, month_year,
        generate_subscripts(pieces, 1)::INTEGER AS line_number,
        regexp_replace(unnest(pieces), '^[[:space:]]+|[[:space:]]+$', '', 'g') AS line
    FROM reports
), placed AS (
    SELECT *,
        bool_or(starts_with(line, '| Rank | Creature')) OVER so_far AS in_table,
        last_value(CASE WHEN contains(line, 'Total battles:')
            THEN nullif(regexp_extract(line, '[0-9]+'), '') END IGNORE NULLS) OVER so_far AS battles,
        [regexp_replace(cell, '^[[:space:]]+|[[:space:]]+$', '', 'g') FOR cell IN string_split(line, '|')] AS cells
    FROM lines
    WINDOW so_far AS (PARTITION BY report_id ORDER BY line_number)
), parsed AS (
    SELECT report_id, line_number, format_name, month_year,
        try_cast(regexp_extract(cells[2], '^[+-]?[0-9]+$') AS INTEGER) AS rank_position,
        lower(cells[3]) AS creature_name,
        try_cast(regexp_extract(cells[4], '^([+-]?[0-9]+(\.[0-9]+)?)%*$', 1) AS DECIMAL(20, 8)) AS usage_percentage,
        try_cast(regexp_extract(cells[5], '^[+-]?[0-9]+$') AS BIGINT) AS raw_count,
        try_cast(regexp_extract(cells[6], '^([+-]?[0-9]+(\.[0-9]+)?)%*$', 1) AS DECIMAL(20, 8)) AS raw_percentage,
        try_cast(coalesce(battles, '0') AS BIGINT) AS total_battles
    FROM placed
    WHERE in_table AND starts_with(line, '|')
)
SELECT * FROM parsed WHERE COLUMNS(* EXCLUDE (total_battles)) IS NOT NULL
