"""Spark session configuration and scratch storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from nadirkit.schemas import Fields
from nadirkit.sources.files import Folder

SETTINGS = {
    # Interpret dates, hours and timestamp strings without a time zone as UTC.
    "spark.sql.session.timeZone": "UTC",
    # The default INT96 encoding has no statistics, which prevents row group skipping by time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE size the partitions of cached batches too, to avoid writing many small files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

_footer_sessions: WeakKeyDictionary[SparkSession, SparkSession] = WeakKeyDictionary()
_materialized_folders: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()
_scoped_folders: ContextVar[list[Folder]] = ContextVar("passing_copies")


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's required settings to an existing session."""
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. If ``master`` is omitted, spark-submit sets it."""
    builder = (
        SparkSession.builder.appName("nadirkit")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(settings or {}))
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def get_footer_session(spark: SparkSession) -> SparkSession:
    """Return a separate session, derived from ``spark``, that counts rows from Parquet footers.

    Only Spark's V2 Parquet reader supports aggregate pushdown, and the reader is set per session.
    """
    if spark not in _footer_sessions:
        session = configure(spark.newSession())
        session.conf.set("spark.sql.sources.useV1SourceList", "")
        session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
        _footer_sessions[spark] = session
    return _footer_sessions[spark]


def get_parallelism(df: DataFrame) -> int:
    """Return the task count for a stage that is compute-heavy relative to its input size."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def create_empty_df(spark: SparkSession, fields: Fields) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in fields.items()
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="nadirkit-", ignore_cleanup_errors=True)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    path = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not path and not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return (path or f"file:{_get_local_temp_dir().name}").rstrip("/")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Name a new folder inside the shared folder given by ``spark.checkpoint.dir``.

    Only a local session may leave that setting out. It then gets a temporary folder, which lasts
    as long as the process.
    """
    return f"{_get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def _allocate_checkpoint_path(spark: SparkSession, label: str) -> tuple[Folder, str]:
    checkpoint_dir = Folder(spark, _get_checkpoint_dir(spark))
    _scoped_folders.get([]).append(checkpoint_dir)
    return (
        checkpoint_dir,
        f"{checkpoint_dir.path}/{checkpoint_dir.new_name(f'{label}-')}",
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the checkpoint directory and read it back.

    The result is computed once, survives executor loss and has its lineage truncated. Its size
    statistics are accurate, so Spark broadcasts it in a join only if it is actually small.
    """
    spark = df.sparkSession
    checkpoint_dir, path = _allocate_checkpoint_path(spark, label)
    df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_folders[materialized_df] = checkpoint_dir
    return materialized_df


def materialize_bucketed(
    df: DataFrame, label: str, key: str, n_buckets: int
) -> DataFrame:
    """Materialize ``df`` bucketed by ``key``, so joins and windows on that key do not shuffle it.

    Spark supports bucketing only for tables, so a table is registered and then dropped once loaded.
    """
    spark = df.sparkSession
    table = f"nadirkit_{uuid.uuid4().hex}"
    checkpoint_dir, path = _allocate_checkpoint_path(spark, label)
    writer = df.repartition(n_buckets, key).write.bucketBy(n_buckets, key)
    try:
        writer.saveAsTable(table, "parquet", path=path)
        materialized_df = spark.table(table)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    _materialized_folders[materialized_df] = checkpoint_dir
    return materialized_df


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete ``materialize`` results that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if df in _materialized_folders:
            _materialized_folders.pop(df).discard_own()


@contextmanager
def passing_copies() -> Iterator[None]:
    """On exit, delete all data that the current thread materialized inside the block."""
    token = _scoped_folders.set(checkpoint_dirs := [])
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for checkpoint_dir in checkpoint_dirs:
            checkpoint_dir.discard_own()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent jobs concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
