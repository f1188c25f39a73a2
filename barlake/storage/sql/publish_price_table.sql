SELECT ticker, count(*) AS row_count, count(DISTINCT date) AS days,
       min(date) AS first_date, max(date) AS last_date,
       count(*) FILTER (
           close IS NULL AND open IS NULL AND high IS NULL AND low IS NULL AND volume IS NULL
       ) AS empty_rows
FROM stored_prices
GROUP BY ticker
