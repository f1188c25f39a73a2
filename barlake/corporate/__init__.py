"""Corporate actions (splits, dividends, ticker changes) and their effect on stored prices."""
