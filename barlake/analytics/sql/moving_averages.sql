WITH RECURSIVE prices AS (
    SELECT DISTINCT ticker, date, adj_close AS price
    FROM bar_history
    WHERE isfinite(adj_close) AND adj_close > 0
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS bar FROM prices
), smoothed AS (
    SELECT ticker, bar, price AS ema_20 FROM numbered WHERE bar = 1
    UNION ALL
    SELECT numbered.ticker, numbered.bar, 2 / 21 * price + 19 / 21 * ema_20
    FROM smoothed
    JOIN numbered ON numbered.ticker = smoothed.ticker AND numbered.bar = smoothed.bar + 1
)
SELECT ticker, date, price,
       CASE WHEN bar >= 20 THEN avg(price) OVER (series ROWS 19 PRECEDING) END AS sma_20,
       CASE WHEN bar >= 50 THEN avg(price) OVER (series ROWS 49 PRECEDING) END AS sma_50,
       ema_20
FROM numbered JOIN smoothed USING (ticker, bar)
WINDOW series AS (PARTITION BY ticker ORDER BY date)
