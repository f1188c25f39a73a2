SELECT date, ticker, close, open, high, low, volume FROM stored_prices
UNION ALL
SELECT date, ticker, close, open, high, low, volume FROM landed_bars
