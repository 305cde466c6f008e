"""Session helpers.

All operators treat ``TimestampType`` columns as instants and derive exchange
dates with explicit time zones, which is only exact when the session zone is
UTC.  Jobs therefore call :func:`use_utc` before they run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EXCHANGE_TZ = "Africa/Nairobi"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tickspark") -> SparkSession:
    """A session configured the way the jobs expect (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Spark already runs one Python worker per core; keep NumPy's BLAS single-threaded
        # inside each so grouped model fits do not oversubscribe the cores.
        .config("spark.executorEnv.OPENBLAS_NUM_THREADS", "1")
        .config("spark.executorEnv.OMP_NUM_THREADS", "1")
        .config("spark.executorEnv.MKL_NUM_THREADS", "1")
        .getOrCreate()
    )


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (timestamps are stored as UTC instants)."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, or None if unset."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several consumers.

    With a shared checkpoint folder configured the result is checkpointed
    (lineage cut, survives executor loss); otherwise it is persisted, and lost
    partitions are recomputed from lineage.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist()


def _group_tasks(spark: SparkSession) -> int:
    return max(spark.sparkContext.defaultParallelism,
               int(spark.conf.get("spark.sql.shuffle.partitions")))


def spread_groups(df: DataFrame, *keys: str, numbered: bool = False) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` into at least one partition per core.

    Grouped Python work (model fits, scoring) is heavy per group but small in
    bytes, so adaptive execution would otherwise coalesce its shuffle into a
    few partitions and run the groups one after another.  A repartition with
    an explicit count is left as it is, and the grouped operator reuses its
    partitioning without another shuffle.  Both sides of a cogroup use this,
    so they stay co-partitioned.

    Hashing leaves some partitions with several of a few heavy groups and
    others with none.  If the only key is an integer that numbers the groups
    from 0, ``numbered`` deals them out in turn instead.
    """
    tasks = _group_tasks(df.sparkSession)
    return df.repartitionById(tasks, *keys) if numbered else df.repartition(tasks, *keys)


def balance_groups(df: DataFrame, *keys: str) -> DataFrame:
    """Range-partition ``df`` on ``keys`` for one-sided grouped Python work.

    The bounds come from a sample of the rows, so each task gets a contiguous
    run of whole groups with about the same number of rows, and no two small
    groups collide in one task while another task idles.  Unlike a hash
    repartition, it is kept when the input is already hash-partitioned on the
    same keys (there a repartition with the same count is dropped as
    redundant, and the input's own exchange is then coalesced into a few
    tasks).
    """
    return df.repartitionByRange(_group_tasks(df.sparkSession), *keys)
