-- Each name's usage in two consecutive months, wherever its format has entries in both.
WITH later AS {{monthly_entries}},
earlier AS (SELECT * REPLACE (month_number + 1 AS month_number) FROM later),
comparable AS (
    SELECT DISTINCT format_name, month_number, month_year
    FROM later SEMI JOIN earlier USING (format_name, month_number)
)
SELECT creature_name, format_name, comparable.month_year,
    earlier.usage_percentage AS previous_usage, later.usage_percentage
FROM later FULL JOIN earlier USING (creature_name, format_name, month_number)
    JOIN comparable USING (format_name, month_number)
