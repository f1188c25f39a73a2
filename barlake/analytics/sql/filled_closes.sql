WITH prices AS (
    SELECT DISTINCT ticker, date, adj_close AS price
    FROM bar_history
    WHERE isfinite(adj_close) AND adj_close > 0
), calendar AS (
    SELECT date, row_number() OVER (ORDER BY date) AS day
    FROM (SELECT DISTINCT date FROM bar_history)
), spans AS (
    SELECT *, coalesce(lead(day) OVER (PARTITION BY ticker ORDER BY day) - 1, day) AS last_day
    FROM prices JOIN calendar USING (date)
)
SELECT ticker, calendar.date, price, spans.date AS source_date,
       (calendar.day - spans.day)::INT AS days_stale
FROM spans JOIN calendar ON calendar.day BETWEEN spans.day AND last_day
