"""Default symbols and dates for the predefined queries. Jobs take these as arguments instead."""

from datetime import date, datetime

INDEX_FUND = "ZUQA"
CORE_SYMBOLS = (INDEX_FUND, "QEVU", "XOLU", "VYKO", "JUZE", "KWEZ")

# Watchlist for the wide-format downloads. YBRO has no volume and NOSUCH is missing entirely.
DOWNLOAD_SYMBOLS = (*CORE_SYMBOLS, "YBRO", "NOSUCH")

MONTH_START = date(2024, 5, 1)
AS_OF = date(2024, 5, 31)
LAKE_AS_OF = date(2024, 3, 31)
KNOWN_AT = datetime(2024, 5, 15, 12)
TRAIN_UNTIL = date(2024, 4, 30)
