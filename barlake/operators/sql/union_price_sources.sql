SELECT 'stored_prices' AS source, date, ticker, close, open, high, low, volume,
       NULL::DOUBLE AS adj_close, NULL::BIGINT AS load_id
FROM stored_prices
UNION ALL
SELECT 'landed_bars', date, ticker, close, open, high, low, volume, NULL, load_id
FROM landed_bars
UNION ALL
SELECT 'bar_history', strftime(date, '%Y-%m-%d'), ticker, close, open, high, low, volume,
       adj_close, NULL
FROM bar_history
