"""File I/O for JSON documents consumed by external programs.

Documents that scale with the data are stored as directories of text part files, so tasks can read
and write them in parallel. Concatenating the parts in name order (``cat part-*``) yields the JSON.
"""

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from nadirkit.session import create_empty_df
from nadirkit.sources.files import Folder

LINE_FIELDS = {
    "folder": "STRING",
    "at": "STRUCT<part STRING, split BIGINT, row BIGINT>",
    "line": "STRING",
}


def write_parts(lines_df: DataFrame, path: str, *partition_cols: str) -> None:
    """Overwrite ``path`` with globally sorted lines, one document per ``partition_cols`` value.

    ``lines_df`` must have a ``line`` column and the sort keys ``section`` and ``index``.
    Without ``partition_cols``, a single document is written.
    """
    sorted_df = lines_df.sortWithinPartitions(*partition_cols, "section", "index")
    sorted_df.select(*partition_cols, "line").write.save(
        path, "text", "overwrite", list(partition_cols)
    )


def read_parts(spark: SparkSession, path: str) -> DataFrame:
    """Read each document ``line`` under ``path`` with its ``folder`` and sort position ``at``."""
    if not Folder(spark, path).exists():
        return create_empty_df(spark, LINE_FIELDS)
    return spark.read.text(path, recursiveFileLookup=True).selectExpr(
        "regexp_replace(_metadata.file_path, '/[^/]*$', '') AS folder",
        """struct(_metadata.file_name AS part, _metadata.file_block_start AS split,
                  monotonically_increasing_id() AS row) AS at""",
        "value AS line",
    )


def write_files(documents_df: DataFrame) -> None:
    """Write each ``body`` from the executors as a single file at the URI in ``path``.

    Uses Arrow file systems because Spark writers generate their own file names. Each file is
    replaced atomically, and task retries are idempotent.
    """

    def write_partition(batches: Iterable) -> Iterable:
        from pyarrow.fs import FileSystem

        for batch in batches:
            for uri, body in zip(batch["path"].to_pylist(), batch["body"]):
                fs, path = FileSystem.from_uri(uri)
                temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(body.as_buffer())
                fs.move(temp_path, path)
        return iter(())

    binary_df = documents_df.selectExpr("path", "binary(body) AS body")
    binary_df.mapInArrow(write_partition, "path STRING").write.save(
        format="noop", mode="append"
    )
