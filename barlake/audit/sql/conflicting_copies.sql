SELECT ticker, date, count(*) AS copies,
       count(DISTINCT (close, open, high, low, volume)) AS versions,
       min(close) FILTER (isfinite(close)) AS min_close,
       max(close) FILTER (isfinite(close)) AS max_close,
       min(volume) AS min_volume, max(volume) AS max_volume
FROM stored_prices
GROUP BY ticker, date
HAVING versions > 1
