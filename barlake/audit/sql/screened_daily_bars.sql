WITH surrounded AS (
    SELECT *, list_sort(list(price) OVER around) AS prices
    FROM (SELECT DISTINCT * FROM ticks WHERE isfinite(price) AND price > 0)
    WINDOW around AS (
        PARTITION BY ticker, traded_at::DATE ORDER BY traded_at, trade_id
        ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING
    )
), referenced AS (
    SELECT *, if(len(prices) >= 5, prices[(len(prices) + 1) // 2], price) AS usual FROM surrounded
)
SELECT traded_at::DATE AS date, ticker,
       last(price ORDER BY traded_at, trade_id) AS close,
       first(price ORDER BY traded_at, trade_id) AS open,
       max(price) AS high, min(price) AS low,
       sum(shares)::BIGINT AS volume, count(*) AS trades
FROM referenced
WHERE shares > 0 AND price BETWEEN 0.9::DOUBLE * usual AND 1.1::DOUBLE * usual
GROUP BY ALL
