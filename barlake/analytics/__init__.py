"""Analytics over the data lake and warehouse tables."""
