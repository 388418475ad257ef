"""Readers for input tables, raw files and the feed's clock ticks."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nadirkit.functions.times import time_bucket_start
from nadirkit.schemas import INPUT_SCHEMAS, to_ddl
from nadirkit.session import configure, create_empty_df, get_parallelism
from nadirkit.sources.files import Folder

# Keeps each micro-batch small enough to cache when a stream starts with a large backlog.
MAX_BYTES_PER_BATCH = 64 * 2**30

# A Parquet file below this size is usually one row group, which only one task can read.
ROW_GROUP_BYTES = 32 * 2**20

COMPRESSED_FILE_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|lzo|snappy|zst|zstd)\z"


def _repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition by the first column if the table is too small for one input split per core."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if Folder(df.sparkSession, path).size() < n_cores * ROW_GROUP_BYTES:
        return df.repartition(n_cores, df.columns[0])
    return df


def read_input(
    spark: SparkSession, folder: str, name: str, spread: bool = False
) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema.

    Set ``spread`` to repartition a table with a unique ID before expensive parsing. Large tables
    are not repartitioned.
    """
    path = f"{folder}/{name}.parquet"
    df = configure(spark).read.schema(to_ddl(INPUT_SCHEMAS[name])).parquet(path)
    return _repartition_if_small(df, path) if spread else df


def stream_input(
    spark: SparkSession, folder: str, name: str, spread: bool = False
) -> DataFrame:
    """Streaming version of ``read_input``. The source may be one file or a growing directory."""
    reader = configure(spark).readStream.schema(to_ddl(INPUT_SCHEMAS[name]))
    # The file source rejects a literal path to a single file, but accepts a glob matching it.
    pattern = f"{folder}/{{{name}}}.parquet"
    df = reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH).parquet(pattern)
    return _repartition_if_small(df, f"{folder}/{name}.parquet") if spread else df


def read_documents(spark: SparkSession, path: str, id_column: str) -> DataFrame:
    """Read each file under ``path`` as one row with its ``body``, ``path`` and a path hash as ID.

    Intended for position logs and staging documents. Empty or missing files produce no rows.
    """
    if not Folder(spark, path).exists():
        return create_empty_df(
            spark, {id_column: "BIGINT", "path": "STRING", "body": "STRING"}
        )
    metadata_exprs = (
        f"xxhash64(_metadata.file_path) {id_column}",
        "_metadata.file_path path",
    )
    is_compressed = F.col("_metadata.file_name").rlike(COMPRESSED_FILE_PATTERN)
    files_df = spark.read.load(path, "binaryFile")
    documents_df = files_df.filter(~is_compressed).selectExpr(
        *metadata_exprs, "string(content) body"
    )
    # Only the text reader decompresses, but it takes several times as long to open a file.
    if not files_df.filter(is_compressed).isEmpty():
        decompressed_df = spark.read.text(path, wholetext=True).filter(is_compressed)
        documents_df = documents_df.union(
            decompressed_df.selectExpr(*metadata_exprs, "value body")
        )
    # Coalesce because Spark's 4 MB file open cost would create a task for every 32 small files.
    return documents_df.coalesce(get_parallelism(documents_df))


def read_record_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read element records from JSON Lines files, with one ``body`` per non-blank line."""
    return spark.read.text(path).filter(F.col("value").rlike(r"\S")).toDF("body")


def read_element_sets(spark: SparkSession, path: str) -> DataFrame:
    """Read named TLE sets as Parquet if ``path`` ends in ``.parquet``, otherwise as JSON Lines."""
    file_format = "parquet" if path.rstrip("/").endswith(".parquet") else "json"
    fields = INPUT_SCHEMAS["tle_sets"]
    return (
        configure(spark)
        .read.schema(to_ddl(fields))
        .load(path, file_format)
        .select(*fields)
    )


def stream_clock_ticks(
    spark: SparkSession, interval: timedelta = timedelta(seconds=10)
) -> DataFrame:
    """Return an unbounded stream with one ``tick_at`` per ``interval`` (whole seconds only).

    Ticks missed during downtime are emitted after a restart.
    """
    rate_df = (
        configure(spark).readStream.format("rate").option("rowsPerSecond", 1).load()
    )
    ticks_df = rate_df.filter(F.col("value") % int(interval.total_seconds()) == 0)
    return ticks_df.select(time_bucket_start("timestamp", interval).alias("tick_at"))
