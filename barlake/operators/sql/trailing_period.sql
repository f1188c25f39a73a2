SELECT * FROM bar_history WHERE date > DATE '2024-04-30' AND date <= DATE '2024-05-31'
