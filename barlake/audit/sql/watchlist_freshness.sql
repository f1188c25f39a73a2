WITH priced AS (
    SELECT ticker, max(date) AS last_date, max(load_id) AS last_load_id
    FROM landed_bars
    WHERE isfinite(close)
    GROUP BY ticker
), watched AS (
    SELECT ticker, count(DISTINCT list_id) AS lists
    FROM watchlists
    WHERE ticker IS NOT NULL
    GROUP BY ticker
)
SELECT ticker, lists, last_date, last_load_id,
       CASE WHEN last_date IS NULL THEN 'never'
            WHEN last_date = (SELECT max(last_date) FROM priced) THEN 'fresh'
            ELSE 'stale' END AS status
FROM watched LEFT JOIN priced USING (ticker)
