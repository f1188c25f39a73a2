WITH prices AS (
    SELECT DISTINCT ticker, date, adj_close AS price
    FROM bar_history
    WHERE isfinite(adj_close) AND adj_close > 0
), steps AS (
    SELECT *, price / lag(price) OVER (PARTITION BY ticker ORDER BY date) AS growth
    FROM prices
)
SELECT ticker, date, price, lag(date) OVER (PARTITION BY ticker ORDER BY date) AS previous_date,
       growth - 1 AS simple_return, ln(growth) AS log_return
FROM steps
