SELECT * FROM bar_history
