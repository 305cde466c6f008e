"""tickspark: market quote data work on Apache Spark.

Turns captured quote boards and CSV exports into a typed tick table, answers
market queries over it (latest quotes, daily bars, movers), builds training
windows, fits and evaluates one forecaster per symbol in parallel, and blends
forecasts into confidence-weighted trading signals.  Every operator is a
``DataFrame -> DataFrame`` function that handles all symbols in one job.
"""

__version__ = "0.1.0"
