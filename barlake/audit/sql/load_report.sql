WITH loads AS (
    SELECT load_id, count(*) AS row_count, count(DISTINCT (ticker, date)) AS bars,
           count(DISTINCT ticker) AS symbols,
           count(DISTINCT (ticker, date)) FILTER (
               close IS NULL AND open IS NULL AND high IS NULL AND low IS NULL AND volume IS NULL
           ) AS empty_bars,
           min(date) AS first_date, max(date) AS last_date, max(landed_at) AS last_landed_at
    FROM landed_bars
    GROUP BY load_id
)
SELECT load_id, as_of, coalesce(row_count, 0) AS row_count, coalesce(bars, 0) AS bars,
       coalesce(symbols, 0) AS symbols, coalesce(empty_bars, 0) AS empty_bars,
       first_date, last_date, last_landed_at
FROM load_runs FULL JOIN loads USING (load_id)
