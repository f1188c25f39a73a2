WITH known AS (
    SELECT date, ticker, close, open, high, low, volume, load_id
    FROM landed_bars
    WHERE landed_at <= TIMESTAMP '2024-05-15 12:00:00'
    QUALIFY 1 = row_number() OVER (PARTITION BY ticker, date ORDER BY load_id DESC)
), newest AS (
    SELECT * FROM landed_bars
    QUALIFY 1 = row_number() OVER (PARTITION BY ticker, date ORDER BY load_id DESC)
)
SELECT known.*,
       known.close IS DISTINCT FROM newest.close
       OR known.open IS DISTINCT FROM newest.open
       OR known.high IS DISTINCT FROM newest.high
       OR known.low IS DISTINCT FROM newest.low
       OR known.volume IS DISTINCT FROM newest.volume AS revised_later
FROM known JOIN newest USING (ticker, date)
