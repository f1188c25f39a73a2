SELECT date, ticker, close, open, high, low, volume FROM bar_history
