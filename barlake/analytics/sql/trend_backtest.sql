WITH prices AS (
    SELECT DISTINCT ticker, date, adj_close AS price
    FROM bar_history
    WHERE isfinite(adj_close) AND adj_close > 0
), rules AS (
    SELECT * FROM (VALUES (5), (10), (20)) f(fast), (VALUES (50), (100), (200)) s(slow)
), bars AS (
    SELECT *, row_number() OVER days AS bar,
           lead(price, 2) OVER days / lead(price) OVER days AS step,
           avg(price) OVER (days ROWS fast - 1 PRECEDING)
               > 1.000001 * avg(price) OVER (days ROWS slow - 1 PRECEDING) AS leads
    FROM prices, rules
    WINDOW days AS (PARTITION BY ticker, fast, slow ORDER BY date)
), positions AS (
    SELECT *, leads AND bar >= slow AND step IS NOT NULL AS held,
           lag(held, 1, false) OVER (PARTITION BY ticker, fast, slow ORDER BY bar) AS was_held
    FROM bars
)
SELECT ticker, fast, slow, count(*) FILTER (held) AS steps_held,
       count(*) FILTER (held AND NOT was_held) AS entries,
       coalesce(product(step) FILTER (held), 1) * pow(0.998, entries) AS growth,
       arg_max(price, bar) / max(price) FILTER (bar = slow + 1) AS hold_growth
FROM positions
GROUP BY ticker, fast, slow
HAVING count(*) >= slow + 2
