WITH dividends AS (
    SELECT ticker, ex_date, action_id, amount
    FROM corporate_actions
    WHERE kind = 'dividend'
    QUALIFY 1 = row_number() OVER (PARTITION BY ticker, ex_date ORDER BY action_id DESC)
), closes AS (
    SELECT DISTINCT ticker, date, close FROM bar_history WHERE isfinite(close) AND close > 0
)
SELECT dividends.*, date AS prior_date, close AS prior_close,
       CASE WHEN amount > 0 AND amount < close THEN 1 - amount / close END AS factor
FROM dividends LEFT JOIN closes ON closes.ticker = dividends.ticker AND date < ex_date
QUALIFY 1 = row_number() OVER (PARTITION BY dividends.ticker, ex_date ORDER BY date DESC)
