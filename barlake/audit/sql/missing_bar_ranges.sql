WITH calendar AS (
    SELECT date, row_number() OVER (ORDER BY date) AS day
    FROM (SELECT DISTINCT date FROM bar_history)
), present AS (
    SELECT ticker, day, lead(day) OVER (PARTITION BY ticker ORDER BY day) AS next_day
    FROM (SELECT DISTINCT ticker, date FROM bar_history WHERE isfinite(close))
    JOIN calendar USING (date)
)
SELECT ticker, opening.date AS first_missing, closing.date AS last_missing,
       next_day - present.day - 1 AS days
FROM present
JOIN calendar opening ON opening.day = present.day + 1
JOIN calendar closing ON closing.day = next_day - 1
WHERE next_day > present.day + 1
