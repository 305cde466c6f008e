"""Standard report parameters used when a job is run without overrides."""

import datetime as dt

# Report instant (UTC) and the exchange-local date of the daily run.
AS_OF = dt.datetime(2025, 5, 5, 0, 0, 0)
RUN_DATE = dt.date(2025, 5, 5)
# daily_bars look-back that covers the whole stored history.
DAYS_BACK = 120
# Symbol used by the single-symbol serving queries.
SERVED_SYMBOL = "mvx"
