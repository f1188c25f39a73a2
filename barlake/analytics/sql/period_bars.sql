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
    WHERE finite.open > 0 AND finite.high > 0 AND finite.low > 0 AND finite.close > 0
      AND adj_close > 0
)
SELECT ticker, period, date_trunc(period, date)::DATE AS period_start,
       last(close ORDER BY date) AS close, first(open ORDER BY date) AS open,
       max(high) AS high, min(low) AS low, sum(volume)::BIGINT AS volume, count(*) AS days
FROM adjusted, (VALUES ('week'), ('month')) periods(period)
GROUP BY ALL
