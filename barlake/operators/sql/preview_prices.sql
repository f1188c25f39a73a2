SELECT (row_number() OVER (ORDER BY ticker, date))::INT AS position,
       date, ticker, close, open, high, low, volume
FROM bar_history
QUALIFY position <= 5
