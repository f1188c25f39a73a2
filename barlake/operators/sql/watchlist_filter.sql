SELECT * FROM stored_prices WHERE ticker IN (SELECT ticker FROM watchlists)
