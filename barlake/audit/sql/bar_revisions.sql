WITH bars AS (
    SELECT DISTINCT load_id, date, ticker, close, open, high, low, volume FROM landed_bars
), marked AS (
    SELECT *,
           row_number() OVER by_load = 1
           OR close IS DISTINCT FROM lag(close) OVER by_load
           OR open IS DISTINCT FROM lag(open) OVER by_load
           OR high IS DISTINCT FROM lag(high) OVER by_load
           OR low IS DISTINCT FROM lag(low) OVER by_load
           OR volume IS DISTINCT FROM lag(volume) OVER by_load AS starts
    FROM bars
    WINDOW by_load AS (PARTITION BY ticker, date ORDER BY load_id)
), numbered AS (
    SELECT *, (sum(starts::INT) OVER (PARTITION BY ticker, date ORDER BY load_id))::INT AS version
    FROM marked
)
SELECT ticker, date, version, min(load_id) AS from_load_id,
       lead(min(load_id)) OVER (PARTITION BY ticker, date ORDER BY version) AS to_load_id,
       count(*) AS loads, close, open, high, low, volume
FROM numbered
GROUP BY ticker, date, version, close, open, high, low, volume
