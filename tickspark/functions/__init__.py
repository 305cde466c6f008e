"""Column expressions: parsing board text, exchange calendar, signals."""

from tickspark.functions.calendar import local_date, market_status, next_weekday
from tickspark.functions.signals import (
    model_confidence, nan_to_null, pct_change, reused_confidence, trading_signal,
)

__all__ = [
    "local_date", "market_status", "next_weekday",
    
    "model_confidence", "nan_to_null", "pct_change", "reused_confidence", "trading_signal",
]
