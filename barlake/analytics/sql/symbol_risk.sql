WITH prices AS (
    SELECT DISTINCT ticker, date, adj_close AS price
    FROM bar_history
    WHERE isfinite(adj_close) AND adj_close > 0
), steps AS (
    SELECT *, price / lag(price) OVER (PARTITION BY ticker ORDER BY date) AS growth
    FROM prices
), falls AS (
    SELECT *, 1 - price / max(price) OVER (PARTITION BY ticker ORDER BY date) AS drawdown
    FROM steps
)
SELECT ticker, count(*) AS bars,
       last(price ORDER BY date) / first(price ORDER BY date) - 1 AS total_return,
       stddev_samp(ln(growth)) * sqrt(252) AS volatility,
       max(drawdown) AS max_drawdown,
       first(date ORDER BY drawdown DESC, date) FILTER (drawdown > 0) AS trough_date
FROM falls
GROUP BY ticker
