-- Every month that any page links to, numbered from the newest.
SELECT month_year, row_number() OVER (ORDER BY month_year DESC)::INTEGER AS recency
FROM {{index_months}}
GROUP BY month_year
