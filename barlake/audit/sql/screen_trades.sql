WITH trades AS (
    SELECT DISTINCT *, coalesce(isfinite(price) AND price > 0, false) AS priced FROM ticks
), surrounded AS (
    SELECT *, list_sort(list(price) OVER around) AS prices
    FROM trades
    WINDOW around AS (
        PARTITION BY ticker, traded_at::DATE, priced ORDER BY traded_at, trade_id
        ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING
    )
)
SELECT trade_id, ticker, traded_at, price, shares,
       CASE WHEN priced AND len(prices) >= 5 THEN prices[(len(prices) + 1) // 2] END
           AS reference_price,
       CASE
           WHEN NOT priced THEN 'bad_price'
           WHEN coalesce(shares, 0) <= 0 THEN 'bad_shares'
           WHEN price > 1.1::DOUBLE * reference_price OR price < 0.9::DOUBLE * reference_price
               THEN 'outlier'
       END AS reason
FROM surrounded
WHERE reason IS NOT NULL
