WITH prices AS (
    SELECT DISTINCT ticker, date, adj_close AS price
    FROM bar_history
    WHERE isfinite(adj_close) AND adj_close > 0
), steps AS (
    SELECT *, price / lag(price) OVER (PARTITION BY ticker ORDER BY date) AS growth
    FROM prices
), moves AS (
    SELECT date, ticker, growth - 1 AS day_return FROM steps
), ranked AS (
    SELECT *, 'gainer' AS side,
           row_number() OVER (PARTITION BY date ORDER BY day_return DESC, ticker) AS place
    FROM moves WHERE day_return > 0
    UNION ALL
    SELECT *, 'loser', row_number() OVER (PARTITION BY date ORDER BY day_return, ticker)
    FROM moves WHERE day_return < 0
)
SELECT date, side, place::INT AS place, ticker, day_return FROM ranked WHERE place <= 10
