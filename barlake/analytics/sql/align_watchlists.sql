WITH bars AS (
    SELECT DISTINCT ticker, date, volume,
           CASE WHEN NOT isnan(close) THEN close END AS close,
           CASE WHEN NOT isnan(open) THEN open END AS open,
           CASE WHEN NOT isnan(high) THEN high END AS high,
           CASE WHEN NOT isnan(low) THEN low END AS low
    FROM bar_history
    WHERE date > DATE '2024-04-30' AND date <= DATE '2024-05-31'
), members AS (
    SELECT list_id, ticker, min(slot) AS slot
    FROM watchlists
    WHERE ticker IN (SELECT ticker FROM bars)
    GROUP BY ALL
), days AS (
    SELECT DISTINCT list_id, date FROM members JOIN bars USING (ticker)
)
SELECT list_id, slot, days.date, members.ticker, close, open, high, low, volume,
       bars.ticker IS NULL AS padded
FROM members
JOIN days USING (list_id)
LEFT JOIN bars ON bars.ticker = members.ticker AND bars.date = days.date
