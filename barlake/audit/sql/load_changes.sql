WITH bars AS (
    SELECT DISTINCT load_id, date, ticker, close, open, high, low, volume FROM landed_bars
), loads AS (
    SELECT ticker, load_id, min(date) AS first_date,
           lag(load_id) OVER (PARTITION BY ticker ORDER BY load_id) AS previous_load_id
    FROM bars
    GROUP BY ticker, load_id
), compared AS (
    SELECT loads.*, old.date IS NULL AS is_new,
           new.close IS DISTINCT FROM old.close
           OR new.open IS DISTINCT FROM old.open
           OR new.high IS DISTINCT FROM old.high
           OR new.low IS DISTINCT FROM old.low
           OR new.volume IS DISTINCT FROM old.volume AS differs
    FROM loads
    JOIN bars new ON new.ticker = loads.ticker AND new.load_id = loads.load_id
    LEFT JOIN bars old
        ON old.ticker = loads.ticker AND old.load_id = previous_load_id AND old.date = new.date
), gone AS (
    SELECT loads.ticker, loads.load_id, count(*) AS withdrawn
    FROM loads
    JOIN bars old ON old.ticker = loads.ticker AND old.load_id = previous_load_id
    ANTI JOIN bars new
        ON new.ticker = loads.ticker AND new.load_id = loads.load_id AND new.date = old.date
    WHERE old.date >= first_date
    GROUP BY ALL
)
SELECT ticker, load_id, previous_load_id,
       count(*) FILTER (is_new) AS added,
       count(*) FILTER (NOT is_new AND differs) AS changed,
       count(*) FILTER (NOT is_new AND NOT differs) AS unchanged,
       coalesce(max(withdrawn), 0) AS withdrawn
FROM compared LEFT JOIN gone USING (ticker, load_id)
GROUP BY ticker, load_id, previous_load_id
