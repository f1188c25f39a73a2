WITH trades AS (
    SELECT DISTINCT * FROM ticks WHERE isfinite(price)
), bars AS (
    SELECT ticker, traded_at::DATE AS date,
           last(price ORDER BY traded_at, trade_id) AS close,
           first(price ORDER BY traded_at, trade_id) AS open,
           max(price) AS high, min(price) AS low,
           sum(shares)::BIGINT AS volume, count(*) AS trades
    FROM trades
    GROUP BY ALL
)
SELECT date, ticker, close, open, high, low, volume, trades FROM bars
