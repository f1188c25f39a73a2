SELECT date, ticker, close, open, high, low, volume, load_id
FROM (SELECT * FROM stored_prices UNION ALL BY NAME SELECT * FROM landed_bars)
QUALIFY 1 = row_number() OVER (
    PARTITION BY ticker, date
    ORDER BY load_id DESC NULLS LAST, volume DESC NULLS LAST, close DESC NULLS LAST,
             open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST
)
