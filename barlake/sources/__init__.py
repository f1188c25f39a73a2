"""Data sources: input tables, literal rows and a market data provider."""
