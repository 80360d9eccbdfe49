-- The three newest published months.
SELECT * FROM {{published_months}} WHERE recency <= 3
