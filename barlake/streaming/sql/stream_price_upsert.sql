SELECT date, ticker, close, open, high, low, volume, load_id,
       min(load_id) OVER bar AS first_load_id, max(load_id) OVER bar AS last_load_id
FROM landed_bars
WINDOW bar AS (PARTITION BY ticker, date)
QUALIFY 1 = row_number() OVER (
    PARTITION BY ticker, date
    ORDER BY close IS NULL AND open IS NULL AND high IS NULL AND low IS NULL AND volume IS NULL,
             load_id DESC
)
