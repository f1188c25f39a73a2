WITH month AS (
    SELECT date, ticker, volume,
           CASE WHEN isfinite(open) THEN open END AS open,
           CASE WHEN isfinite(high) THEN high END AS high,
           CASE WHEN isfinite(low) THEN low END AS low,
           CASE WHEN isfinite(adj_close) THEN adj_close END AS adj_close,
           CASE WHEN isfinite(adj_close) AND isfinite(close) AND close <> 0
                THEN adj_close / close END AS ratio
    FROM bar_history
    WHERE date BETWEEN DATE '2024-05-01' AND DATE '2024-05-31'
      AND ticker IN (SELECT ticker FROM watchlists)
)
SELECT date::VARCHAR AS date, ticker, adj_close AS close,
       open * ratio AS open, high * ratio AS high, low * ratio AS low, volume
FROM month
