"""Order-dependent work per symbol without putting a whole symbol in one task.

A busy symbol can hold a large share of all ticks, so a window partitioned by
symbol alone would run that symbol in a single task.  These helpers partition
by ``(key, bucket)`` instead, where ``bucket`` rises with the order (normally
the hour of the order time, see :func:`time_bucket`), and repair what crosses
bucket edges from small per-bucket aggregates (one row per key and bucket,
so their size grows with the time span, not with the number of ticks).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


BUCKET_UNIT = "hour"


def _cols(names):
    return [F.col(n) if isinstance(n, str) else n for n in names]


def time_bucket(time: str = "time", unit: str = BUCKET_UNIT) -> Column:
    """The ``unit`` (default hour) that holds ``time``; rises with ``time``, so it can bucket a
    ``(time, ...)`` order.  An hour of one busy symbol is a bounded share of its rows."""
    return F.date_trunc(unit, F.col(time))


def _with_bucket(df: DataFrame, bucket) -> tuple[DataFrame, str, bool]:
    if isinstance(bucket, str):
        return df, bucket, False
    return df.withColumn("__bucket", bucket), "__bucket", True


def _without(df: DataFrame, name: str, added: bool) -> DataFrame:
    return df.drop(name) if added else df


def ordered_position(df: DataFrame, key: list[str], order: list[str], bucket: str,
                     name: str = "pos") -> DataFrame:
    """Add ``name``: the 1-based position of each row within ``key`` in ``order``.

    Rows are numbered inside each ``(key, bucket)`` and shifted by the row
    count of the key's earlier buckets.  ``bucket`` is a column name or
    expression that rises with ``order``.
    """
    df, bucket, added = _with_bucket(df, bucket)
    local = df.withColumn("__local", F.row_number().over(
        Window.partitionBy(*key, bucket).orderBy(*_cols(order))))
    before = Window.partitionBy(*key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (df.groupBy(*key, bucket).count()
               .withColumn("__offset", F.coalesce(F.sum("count").over(before), F.lit(0)))
               .drop("count"))
    out = (local.join(offsets, [*key, bucket])
           .withColumn(name, (F.col("__offset") + F.col("__local")).cast("bigint"))
           .drop("__local", "__offset"))
    return _without(out, bucket, added)


def previous_value(df: DataFrame, key: list[str], order: list[str], bucket: str,
                   value: str, name: str) -> DataFrame:
    """Add ``name``: ``value`` of the previous row within ``key`` in ``order`` (NULL for the first)."""
    df, bucket, added = _with_bucket(df, bucket)
    w = Window.partitionBy(*key, bucket).orderBy(*_cols(order))
    order_key = F.struct(*_cols(order))
    last_of_bucket = (df.groupBy(*key, bucket)
                      .agg(F.max_by(F.col(value), order_key).alias("__last"))
                      .withColumn("__carry", F.lag("__last").over(
                          Window.partitionBy(*key).orderBy(bucket)))
                      .drop("__last"))
    out = (df.withColumn("__lag", F.lag(value).over(w))
           .withColumn("__first", F.row_number().over(w) == 1)
           .join(last_of_bucket, [*key, bucket])
           .withColumn(name, F.when(F.col("__first"), F.col("__carry")).otherwise(F.col("__lag")))
           .drop("__lag", "__first", "__carry"))
    return _without(out, bucket, added)


def last_non_null(df: DataFrame, key: list[str], order: list[str], bucket: str,
                  value: str, name: str, before: bool = False) -> DataFrame:
    """Add ``name``: the latest non-NULL ``value`` at or before each row within ``key``.

    With ``before``, the row's own value doesn't count.
    """
    df, bucket, added = _with_bucket(df, bucket)
    w = (Window.partitionBy(*key, bucket).orderBy(*_cols(order))
         .rowsBetween(Window.unboundedPreceding, -1 if before else 0))
    known = F.when(F.col(value).isNotNull(), F.struct(*_cols(order)))
    carry = (df.groupBy(*key, bucket).agg(F.max_by(F.col(value), known).alias("__last"))
             .withColumn("__carry", F.last("__last", ignorenulls=True).over(
                 Window.partitionBy(*key).orderBy(bucket)
                 .rowsBetween(Window.unboundedPreceding, -1)))
             .drop("__last"))
    out = (df.withColumn("__within", F.last(value, ignorenulls=True).over(w))
           .join(carry, [*key, bucket])
           .withColumn(name, F.coalesce(F.col("__within"), F.col("__carry")))
           .drop("__within", "__carry"))
    return _without(out, bucket, added)


def trailing_arrays(df: DataFrame, key: list[str], position: str, value: str, length: int,
                    name: str, chunk_rows: int = 8192) -> DataFrame:
    """Add ``name``: the ``length`` values before each row within ``key``, oldest first.

    ``position`` is a gap-free 1-based row number per key (see
    :func:`ordered_position`).  Rows are cut into chunks of ``chunk_rows``
    positions; the last ``length`` rows of each chunk are copied into the next
    chunk as context, so each window frame sees its predecessors while no
    chunk is larger than ``chunk_rows + length`` rows.  Rows with fewer than
    ``length`` predecessors get an array shorter than ``length``.
    """
    if chunk_rows <= length:
        raise ValueError("chunk_rows must exceed the window length")
    p0 = F.col(position) - 1
    own = df.withColumn("__chunk", F.floor(p0 / chunk_rows)).withColumn("__ctx", F.lit(False))
    context = (df.filter(F.pmod(p0, chunk_rows) >= chunk_rows - length)
               .withColumn("__chunk", F.floor(p0 / chunk_rows) + 1)
               .withColumn("__ctx", F.lit(True)))
    w = (Window.partitionBy(*key, "__chunk").orderBy(position).rowsBetween(-length, -1))
    return (own.unionByName(context)
            .withColumn(name, F.collect_list(value).over(w))
            .filter(~F.col("__ctx"))
            .drop("__chunk", "__ctx"))


def with_group_values(df: DataFrame, keys: list[str], *aggs: Column) -> DataFrame:
    """Add per-group aggregates to every row, as an unbounded window over ``keys`` would.

    The aggregates come from a hash aggregation (partial before the shuffle)
    joined back on null-safe key equality, so NULL keys form one group as in
    a window.  A key holding a large share of the rows is streamed through
    the join, which adaptive execution can split, instead of being buffered
    in a single window task.
    """
    renamed = [f"__g{i}" for i in range(len(keys))]
    groups = df.groupBy(*[F.col(k).alias(r) for k, r in zip(keys, renamed)]).agg(*aggs)
    cond = F.lit(True)
    for k, r in zip(keys, renamed):
        cond = cond & F.col(k).eqNullSafe(F.col(r))
    return df.join(groups, cond, "left").drop(*renamed)


# Room for any signed 64-bit tie-breaker between consecutive microseconds.
_TIE_SPAN = 20000000000000000000
_TIE_SHIFT = 9223372036854775808


def time_seq_key(time: str = "time", seq: str = "seq") -> Column:
    """One ``decimal(38,0)`` that orders rows by ``(time, seq)``.

    Unlike a struct, a decimal ordering keeps ``max_by``/``min_by`` in a hash
    aggregation (no sort of the input before the partial aggregate).
    """
    micros = F.unix_micros(F.col(time)).cast("decimal(38,0)")
    tie = F.col(seq).cast("decimal(38,0)") + F.lit(str(_TIE_SHIFT)).cast("decimal(38,0)")
    return (micros * F.lit(str(_TIE_SPAN)).cast("decimal(38,0)") + tie).cast("decimal(38,0)")


def order_struct(*names: str) -> Column:
    """Struct of columns used as a lexicographic ordering key (e.g. ``time, seq``)."""
    return F.struct(*[F.col(n) for n in names])
