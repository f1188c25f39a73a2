SELECT * FROM ticks WHERE ticker IN (SELECT ticker FROM watchlists)
