WITH bars AS (
    SELECT DISTINCT load_id, date, ticker, close, open, high, low, volume FROM landed_bars
), loads AS (
    SELECT ticker, load_id, min(date) AS first_date,
           lag(load_id) OVER (PARTITION BY ticker ORDER BY load_id) AS previous_load_id
    FROM bars
    GROUP BY ticker, load_id
)
SELECT loads.ticker, loads.load_id, previous_load_id, count(*) AS shared_days,
       median(new.close / old.close) AS factor
FROM loads
JOIN bars new ON new.ticker = loads.ticker AND new.load_id = loads.load_id
JOIN bars old
    ON old.ticker = loads.ticker AND old.load_id = previous_load_id AND old.date = new.date
WHERE isfinite(new.close) AND new.close > 0 AND isfinite(old.close) AND old.close > 0
GROUP BY ALL
HAVING shared_days >= 3 AND (factor < 0.999::DOUBLE OR factor > 1.001::DOUBLE)
