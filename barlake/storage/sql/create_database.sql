SELECT * FROM symbol_changes
