WITH finite AS (
    SELECT DISTINCT ticker, date, volume,
           CASE WHEN isfinite(open) THEN open END AS open,
           CASE WHEN isfinite(high) THEN high END AS high,
           CASE WHEN isfinite(low) THEN low END AS low,
           CASE WHEN isfinite(close) THEN close END AS close,
           CASE WHEN isfinite(adj_close) THEN adj_close END AS adj_close
    FROM bar_history
), adjusted AS (
    SELECT date, ticker, adj_close AS close,
           open * (adj_close / nullif(close, 0)) AS open,
           high * (adj_close / nullif(close, 0)) AS high,
           low * (adj_close / nullif(close, 0)) AS low, volume
    FROM finite
), reloaded AS (
    SELECT ticker FROM corporate_actions
    WHERE kind = 'split' AND ex_date BETWEEN DATE '2024-05-01' AND DATE '2024-05-31'
    INTERSECT SELECT ticker FROM stored_prices
    INTERSECT SELECT ticker FROM bar_history
)
SELECT * FROM stored_prices WHERE ticker NOT IN (SELECT ticker FROM reloaded)
UNION ALL BY NAME
SELECT * REPLACE (strftime(date, '%Y-%m-%d') AS date)
FROM adjusted
WHERE ticker IN (SELECT ticker FROM reloaded)
