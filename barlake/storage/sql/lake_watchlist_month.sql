SELECT date, ticker, close, open, high, low, volume, count(*) AS copies
FROM stored_prices
WHERE ticker IN (SELECT ticker FROM watchlists) AND date > '2024-02-29' AND date <= '2024-03-31'
GROUP BY ALL
