"""Per-symbol forecasters fitted and applied as grouped Spark jobs.

Windows, scaling, splits and metrics are DataFrame code; only the numeric
fit and forward pass run in NumPy inside ``applyInPandas`` on the executors,
one symbol (or one chunk of a symbol) per group.
"""
