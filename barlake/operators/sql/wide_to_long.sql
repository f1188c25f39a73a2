WITH floating(date, ticker, close, open, high, low, volume) AS (
    SELECT date, 'QEVU', qevu.close, qevu.open, qevu.high, qevu.low, qevu.volume
    FROM wide_frames
    UNION ALL
    SELECT date, 'XOLU', xolu.close, xolu.open, xolu.high, xolu.low, xolu.volume
    FROM wide_frames
    UNION ALL
    SELECT date, 'VYKO', vyko.close, vyko.open, vyko.high, vyko.low, vyko.volume
    FROM wide_frames
    UNION ALL
    SELECT date, 'JUZE', juze.close, juze.open, juze.high, juze.low, juze.volume
    FROM wide_frames
    UNION ALL
    SELECT date, 'KWEZ', kwez.close, kwez.open, kwez.high, kwez.low, kwez.volume
    FROM wide_frames
), stacked AS (
    SELECT * REPLACE (TRY_CAST(trunc(volume) AS BIGINT) AS volume) FROM floating
    UNION ALL
    SELECT date, 'ZUQA', zuqa.close, zuqa.open, zuqa.high, zuqa.low, zuqa.volume
    FROM wide_frames
)
SELECT date, ticker,
       CASE WHEN NOT isnan(close) THEN close END AS close,
       CASE WHEN NOT isnan(open) THEN open END AS open,
       CASE WHEN NOT isnan(high) THEN high END AS high,
       CASE WHEN NOT isnan(low) THEN low END AS low,
       volume
FROM stacked
