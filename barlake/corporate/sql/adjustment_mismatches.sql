WITH notices AS (
    SELECT * FROM corporate_actions
    QUALIFY 1 = row_number() OVER (PARTITION BY ticker, ex_date, kind ORDER BY action_id DESC)
), closes AS (
    SELECT DISTINCT ticker, date, close, adj_close
    FROM bar_history
    WHERE isfinite(close) AND close > 0
), effects AS (
    SELECT ticker, ex_date, ratio AS step
    FROM notices
    WHERE kind = 'split' AND isfinite(ratio) AND ratio > 0
    UNION ALL
    SELECT notices.ticker, ex_date, 1 / (1 - amount / close)
    FROM notices ASOF JOIN closes ON closes.ticker = notices.ticker AND ex_date > date
    WHERE kind = 'dividend' AND amount > 0 AND amount < close
), bars AS (
    SELECT ticker, date, lag(date) OVER series AS previous_date,
           (adj_close / close) / lag(adj_close / close) OVER series AS provider_step
    FROM closes
    WHERE isfinite(adj_close) AND adj_close > 0
    WINDOW series AS (PARTITION BY ticker ORDER BY date)
), steps AS (
    SELECT bars.*, coalesce(product(step), 1) AS expected_step
    FROM bars
    LEFT JOIN effects
        ON effects.ticker = bars.ticker AND ex_date > previous_date AND ex_date <= date
    GROUP BY ALL
)
SELECT *, CASE WHEN abs(expected_step - 1) <= 0.001 THEN 'unannounced'
               WHEN abs(provider_step - 1) <= 0.001 THEN 'not_applied'
               ELSE 'wrong_size' END AS finding
FROM steps
WHERE abs(provider_step - expected_step) > 0.001 * expected_step
