"""Jobs over a folder of stored tables.

Each job is a function ``(spark, base_dir, **params) -> DataFrame`` that reads
the tables it needs from ``base_dir`` and composes operators.  Default
parameters are the standard report settings: the report instant
``AS_OF`` and the windows below.
"""
