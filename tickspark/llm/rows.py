"""Run a per-document function over Arrow batches while the other columns ride along."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickspark.session import checkpoint_dir

BLOCK_BYTES = 4 << 20
BATCH_BYTES = 8 << 20


def slices(batch: pa.RecordBatch, values: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut a batch and its texts so that the texts of each slice have at most ``limit`` bytes; a longer text is alone."""
    length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    sizes = np.asarray(pc.fill_null(length(values), 0), dtype=np.int64)
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        before = int(ends[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(start, stop - start), values.slice(start, stop - start)
        start = stop


def numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Add each row's position ``pos`` in its group, from 0, and the group's size ``n``.

    Rows are range-partitioned, so a group of any size lies in neighbouring
    parts; each part counts its own and starts after those before it.  The
    group must not be null.
    """
    keys = [group, *order]
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn(
        "_at", F.monotonically_increasing_id()).checkpoint().withColumn("_part", F.shiftright("_at", 33))
    whole = Window.partitionBy(group)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy(group, "_part").agg(F.count("*").alias("_rows"), F.min("_at").alias("_first")).select(
        group, "_part", F.sum("_rows").over(whole).alias("n"),
        (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return placed.join(parts, [group, "_part"]).withColumn("pos", F.col("_at") + F.col("_shift")).drop(
        "_at", "_part", "_shift")


def stored(table: DataFrame) -> DataFrame:
    """Write a table into the shared checkpoint folder and read it back.

    Unlike a checkpoint, which keeps the estimate of its plan, the result has
    its true size; in loops of joins the estimates would grow without end.
    """
    path = f"{checkpoint_dir(table.sparkSession)}/table-{uuid.uuid4().hex}"
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def small_batches(spark: SparkSession, limit: int = BATCH_BYTES) -> None:
    """Let Spark send at most ``limit`` bytes to Python at once; thousands of long texts would fill its memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(limit))


def annotate(docs: DataFrame, text: str | Sequence[str], annotator: Callable[[], Callable[[list], dict]],
             schema: T.StructType, carry: Sequence[str] | None = None) -> DataFrame:
    """Add the columns that a function finds in each document's text.

    ``text`` names the column, or the path to a field of a struct column.
    ``annotator()`` is called once in each task and returns the function, which
    takes a list of texts as UTF-8 bytes (None where null) and returns a list
    or array for each field of ``schema``.  A column of arrays is given as a
    list of numpy arrays instead.  The result has two struct columns:
    ``row`` with the carried columns (default: all), so that no name can
    clash, and ``found`` with the new ones.  No row moves to another task, and
    a text that is carried along goes to Python once.
    """
    small_batches(docs.sparkSession)
    kept = docs.columns if carry is None else list(carry)
    row = F.struct(*[F.col(f"`{c}`") for c in kept]) if kept else F.struct(F.lit(1).alias("_"))
    path = [text] if isinstance(text, str) else list(text)
    column, kind, at = F.col(f"`{path[0]}`"), docs.schema[path[0]].dataType, []
    for name in path[1:]:
        at.append(kind.fieldNames().index(name))
        column, kind = column.getField(name), kind[name].dataType
    carried = path[0] in kept and isinstance(kind, T.StringType)
    if carried:
        at.insert(0, kept.index(path[0]))
        packed = docs.select(row.alias("row"))
    else:
        plain = column if isinstance(kind, T.ArrayType) else column.cast("string").cast("binary")
        packed = docs.select(row.alias("row"), plain.alias("text"))
    names = schema.fieldNames()

    def texts(batch: pa.RecordBatch) -> pa.Array:
        if not carried:
            return batch.column("text")
        values = batch.column("row")
        for i in at:
            values = values.field(i)
        return values.cast(pa.binary())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = annotator()
        for batch in batches:
            for part, values in slices(batch, texts(batch)):
                found = work(_values(values))
                fields = [pa.array(found[n], type=types[n]) for n in names]
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pa.StructArray.from_arrays(fields, names=names)], names=["row", "found"])
        pa.default_memory_pool().release_unused()

    types = {f.name: _arrow(f.dataType) for f in schema}
    return packed.mapInArrow(run, T.StructType([packed.schema["row"], T.StructField("found", schema)]))


def _values(column: pa.Array) -> list:
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    items, at = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    return [items[a:b] for a, b in zip(at[:-1].tolist(), at[1:].tolist())]


def _arrow(kind: T.DataType) -> pa.DataType:
    if isinstance(kind, T.ArrayType):
        return pa.list_(_arrow(kind.elementType))
    if isinstance(kind, T.StructType):
        return pa.struct([pa.field(f.name, _arrow(f.dataType)) for f in kind])
    return {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
            "boolean": pa.bool_(), "binary": pa.binary()}[kind.simpleString()]
