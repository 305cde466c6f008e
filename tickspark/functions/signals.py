"""Signal and confidence expressions shared by forecasting and serving."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed confidences given to a model reused from storage instead of freshly evaluated.
REUSED_CONFIDENCE = {"lstm": 0.70, "rnn": 0.65, "prophet": 0.60}

# A forecast more than this many percent above (below) the price is BUY (SELL).
SIGNAL_THRESHOLD_PCT = 1.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """Turn a double NaN into NULL."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def model_confidence(r2) -> Column:
    """Held-out R² clamped to [0, 1]; NULL or NaN gives 0."""
    r2 = _col(r2).cast("double")
    return (F.when(r2.isNull() | F.isnan(r2), F.lit(0.0))
            .otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), r2))))


def reused_confidence(model) -> Column:
    """Confidence of a model loaded from storage rather than evaluated now."""
    m = _col(model)
    expr = F.lit(None).cast("double")
    for label, value in reversed(list(REUSED_CONFIDENCE.items())):
        expr = F.when(m == label, F.lit(value)).otherwise(expr)
    return expr


def pct_change(predicted, current) -> Column:
    """Percentage change from ``current`` to ``predicted`` in doubles; NULL for NULL or 0 inputs."""
    p = _col(predicted).cast("double")
    c = _col(current).cast("double")
    ok = p.isNotNull() & c.isNotNull() & (p != 0) & (c != 0)
    return F.when(ok, (p - c) / c * 100.0)


def trading_signal(predicted, current, threshold: float = SIGNAL_THRESHOLD_PCT) -> Column:
    """``BUY`` above +threshold %, ``SELL`` below -threshold %, else ``HOLD``."""
    change = pct_change(predicted, current)
    return (F.when(change > threshold, F.lit("BUY"))
            .when(change < -threshold, F.lit("SELL"))
            .otherwise(F.lit("HOLD")))
