WITH prices AS (
    SELECT DISTINCT ticker, date, adj_close AS price
    FROM bar_history
    WHERE isfinite(adj_close) AND adj_close > 0
), framed AS (
    SELECT *, lag(price) OVER series AS previous_price, lead(price) OVER series AS next_price
    FROM prices
    WINDOW series AS (PARTITION BY ticker ORDER BY date)
)
SELECT *, CASE WHEN price > 5 * previous_price AND price > 5 * next_price THEN 'up'
               WHEN previous_price > 5 * price AND next_price > 5 * price THEN 'down'
          END AS direction
FROM framed
WHERE direction IS NOT NULL
