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
)
SELECT load_id, strftime(date, '%Y-%m-%d') AS date, ticker, close, open, high, low, volume
FROM load_runs JOIN adjusted ON date > as_of - INTERVAL 1 MONTH AND date <= as_of
WHERE load_id NOT IN (SELECT load_id FROM landed_bars) AND ticker IN (SELECT ticker FROM watchlists)
