WITH traded AS (
    SELECT ticker, traded_at::DATE AS date,
           last(price ORDER BY traded_at, trade_id) AS tick_close, count(*) AS trades
    FROM (SELECT DISTINCT * FROM ticks WHERE isfinite(price))
    GROUP BY ALL
), quoted AS (
    SELECT DISTINCT ticker, date, close AS bar_close
    FROM bar_history
    WHERE isfinite(close) AND date IN (SELECT date FROM traded)
)
SELECT ticker, date, tick_close, bar_close, coalesce(trades, 0) AS trades,
       CASE WHEN bar_close IS NULL THEN 'no_bar'
            WHEN tick_close IS NULL THEN 'no_ticks'
            WHEN abs(tick_close - bar_close) > 0.01::DOUBLE * abs(bar_close) THEN 'differs'
            ELSE 'agrees' END AS status
FROM traded FULL JOIN quoted USING (ticker, date)
