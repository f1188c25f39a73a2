WITH bars AS (
    SELECT DISTINCT ticker, date, volume,
           CASE WHEN NOT isnan(close) THEN close END AS close,
           CASE WHEN NOT isnan(open) THEN open END AS open,
           CASE WHEN NOT isnan(high) THEN high END AS high,
           CASE WHEN NOT isnan(low) THEN low END AS low
    FROM bar_history
    WHERE ticker IN ('ZUQA', 'QEVU', 'XOLU', 'VYKO', 'JUZE', 'KWEZ')
)
SELECT days.date,
       zuqa.close AS zuqa_close, zuqa.open AS zuqa_open, zuqa.high AS zuqa_high,
       zuqa.low AS zuqa_low, zuqa.volume AS zuqa_volume,
       qevu.close AS qevu_close, qevu.open AS qevu_open, qevu.high AS qevu_high,
       qevu.low AS qevu_low, qevu.volume AS qevu_volume,
       xolu.close AS xolu_close, xolu.open AS xolu_open, xolu.high AS xolu_high,
       xolu.low AS xolu_low, xolu.volume AS xolu_volume,
       vyko.close AS vyko_close, vyko.open AS vyko_open, vyko.high AS vyko_high,
       vyko.low AS vyko_low, vyko.volume AS vyko_volume,
       juze.close AS juze_close, juze.open AS juze_open, juze.high AS juze_high,
       juze.low AS juze_low, juze.volume AS juze_volume,
       kwez.close AS kwez_close, kwez.open AS kwez_open, kwez.high AS kwez_high,
       kwez.low AS kwez_low, kwez.volume AS kwez_volume
FROM (SELECT DISTINCT date FROM bars) days
LEFT JOIN bars zuqa ON zuqa.date = days.date AND zuqa.ticker = 'ZUQA'
LEFT JOIN bars qevu ON qevu.date = days.date AND qevu.ticker = 'QEVU'
LEFT JOIN bars xolu ON xolu.date = days.date AND xolu.ticker = 'XOLU'
LEFT JOIN bars vyko ON vyko.date = days.date AND vyko.ticker = 'VYKO'
LEFT JOIN bars juze ON juze.date = days.date AND juze.ticker = 'JUZE'
LEFT JOIN bars kwez ON kwez.date = days.date AND kwez.ticker = 'KWEZ'
