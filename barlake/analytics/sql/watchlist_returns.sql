WITH prices AS (
    SELECT DISTINCT ticker, date, adj_close AS price
    FROM bar_history
    WHERE isfinite(adj_close) AND adj_close > 0
), steps AS (
    SELECT *, price / lag(price) OVER (PARTITION BY ticker ORDER BY date) AS growth
    FROM prices
), days AS (
    SELECT list_id, date, count(*) AS members, avg(growth) AS day_growth
    FROM (SELECT DISTINCT list_id, ticker FROM watchlists) JOIN steps USING (ticker)
    WHERE growth IS NOT NULL
    GROUP BY ALL
)
SELECT *, 100 * product(day_growth) OVER (PARTITION BY list_id ORDER BY date) AS index_level
FROM days
