"""DataFrame operators over ticks, bars, windows, forecasts and predictions."""
