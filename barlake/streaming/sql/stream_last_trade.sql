SELECT ticker, trade_id, traded_at, price, shares,
       max(price) OVER that_day AS day_high, min(price) OVER that_day AS day_low
FROM ticks
WHERE isfinite(price)
WINDOW that_day AS (PARTITION BY ticker, traded_at::DATE)
QUALIFY 1 = row_number() OVER (PARTITION BY ticker ORDER BY traded_at DESC, trade_id DESC)
