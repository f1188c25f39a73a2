WITH trades AS (
    SELECT DISTINCT ticker, traded_at::DATE AS date, trade_id, traded_at, price
    FROM ticks
    WHERE isfinite(price) AND price > 0
), closes AS (
    SELECT DISTINCT ticker, date AS closed_on, close AS previous_close
    FROM bar_history
    WHERE isfinite(close) AND close > 0
), compared AS (
    SELECT trades.*, closed_on, previous_close,
           CASE WHEN price > 1.05::DOUBLE * previous_close THEN 'up'
                WHEN price < 0.95::DOUBLE * previous_close THEN 'down' END AS direction
    FROM trades ASOF JOIN closes ON trades.ticker = closes.ticker AND date > closed_on
), moves AS (
    SELECT * FROM compared
    WHERE direction IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM corporate_actions actions
        WHERE actions.ticker = compared.ticker AND kind = 'split'
          AND ex_date > closed_on AND ex_date <= date
    )
    QUALIFY 1 = row_number() OVER (PARTITION BY ticker, date, direction ORDER BY traded_at, trade_id)
)
SELECT list_id, ticker, date, direction, trade_id, traded_at, price, previous_close
FROM moves JOIN (SELECT DISTINCT list_id, ticker FROM watchlists) USING (ticker)
