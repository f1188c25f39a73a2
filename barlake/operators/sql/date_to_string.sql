SELECT trade_id, ticker, strftime(traded_at, '%Y-%m-%d') AS date FROM ticks
