WITH RECURSIVE prices AS (
    SELECT DISTINCT ticker, date, adj_close AS price
    FROM bar_history
    WHERE isfinite(adj_close) AND adj_close > 0
), steps AS (
    SELECT *, price / lag(price) OVER (PARTITION BY ticker ORDER BY date) AS growth
    FROM prices
), returns AS (
    SELECT ticker, date, ln(growth) AS r FROM steps WHERE growth IS NOT NULL
), pairs AS (
    SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(DISTINCT list_id) AS lists
    FROM watchlists a JOIN watchlists b USING (list_id)
    WHERE a.ticker < b.ticker
    GROUP BY ALL
), correlations AS (
    SELECT ticker_a, ticker_b, lists, count(*) AS days,
           CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END
               AS correlation
    FROM pairs
    JOIN returns a ON a.ticker = ticker_a
    JOIN returns b ON b.ticker = ticker_b AND b.date = a.date
    GROUP BY ticker_a, ticker_b, lists
    HAVING days >= 20
), links AS (
    SELECT ticker_a AS one, ticker_b AS other FROM correlations WHERE correlation >= 0.8
    UNION ALL
    SELECT ticker_b, ticker_a FROM correlations WHERE correlation >= 0.8
), reachable AS (
    SELECT DISTINCT ticker, ticker AS reached
    FROM prices
    WHERE ticker IN (SELECT ticker FROM watchlists)
    UNION
    SELECT ticker, other FROM reachable JOIN links ON one = reached
)
SELECT ticker, min(reached) AS group_ticker, count(*) AS group_size FROM reachable GROUP BY ticker
