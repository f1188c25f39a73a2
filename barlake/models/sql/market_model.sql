WITH prices AS (
    SELECT DISTINCT ticker, date, adj_close AS price
    FROM bar_history
    WHERE isfinite(adj_close) AND adj_close > 0
), steps AS (
    SELECT *, price / lag(price) OVER (PARTITION BY ticker ORDER BY date) AS growth
    FROM prices
), returns AS (
    SELECT ticker, date, ln(growth) AS r FROM steps WHERE growth IS NOT NULL
), fits AS (
    SELECT own.ticker, count(*) AS days,
           min(market.r) < max(market.r) AS market_moves, min(own.r) < max(own.r) AS moves,
           regr_intercept(own.r, market.r) AS intercept, regr_slope(own.r, market.r) AS slope,
           regr_r2(own.r, market.r) AS explained
    FROM returns own JOIN returns market ON market.date = own.date AND market.ticker = 'ZUQA'
    GROUP BY own.ticker
)
SELECT ticker, days,
       CASE WHEN market_moves THEN intercept END AS alpha,
       CASE WHEN market_moves THEN slope END AS beta,
       CASE WHEN market_moves AND moves THEN explained END AS r_squared
FROM fits
WHERE days >= 20
