WITH finite AS (
    SELECT DISTINCT ticker, date, volume,
           CASE WHEN isfinite(open) THEN open END AS open,
           CASE WHEN isfinite(high) THEN high END AS high,
           CASE WHEN isfinite(low) THEN low END AS low,
           CASE WHEN isfinite(close) THEN close END AS close,
           CASE WHEN isfinite(adj_close) THEN adj_close END AS adj_close
    FROM bar_history
), flagged AS (
    SELECT ticker, date,
           open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR adj_close IS NULL
               OR volume IS NULL AS missing_value,
           coalesce(open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 OR adj_close <= 0, false)
               AS not_positive,
           coalesce(high < open OR high < low OR high < close OR low > open OR low > close, false)
               AS bad_range,
           coalesce(volume < 0, false) AS negative_volume
    FROM finite
)
SELECT * FROM flagged WHERE missing_value OR not_positive OR bad_range OR negative_volume
