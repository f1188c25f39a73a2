SELECT * FROM watchlists
