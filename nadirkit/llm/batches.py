"""Helpers for running NumPy code on size-limited Arrow batches inside Spark tasks."""

import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext, SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nadirkit.session import configure

# This limit and the size of the largest single value bound a Python worker's memory usage.
BATCH_BYTES = 8 * 2**20

_SHIP_LOCK = threading.Lock()


def _ship_library(sc: SparkContext) -> None:
    """Distribute the library as a zip file so that executors do not need it installed."""
    package_dir = Path(__file__).resolve().parents[1]
    archive_path = Path(
        SparkFiles.getRootDirectory(), sc.applicationId, "nadirkit-tasks.zip"
    )
    with _SHIP_LOCK:
        if package_dir.is_dir() and not archive_path.exists():
            archive_path.parent.mkdir(exist_ok=True)
            with zipfile.ZipFile(archive_path, "w") as archive:
                for module in package_dir.rglob("*.py"):
                    name = module.relative_to(package_dir.parent).as_posix()
                    archive.writestr(name, module.read_bytes())
            sc.addPyFile(str(archive_path))


def prepare_session(spark: SparkSession) -> None:
    """Configure a session to run this package's Python code on its executors."""
    configure(spark).conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    _ship_library(spark.sparkContext)


def apply_arrow_udf(
    df: DataFrame,
    column: Column | str,
    return_type: str,
    func: Callable[[pa.Array], pa.Array],
) -> Column:
    """Apply ``func`` to ``column`` of ``df`` as an Arrow UDF that returns ``return_type``."""
    prepare_session(df.sparkSession)

    def process_batch(values: pa.Array) -> pa.Array:
        result = func(values)
        # Otherwise Arrow retains the batch's working memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        return result

    # Mark the UDF nondeterministic, or the optimiser re-evaluates it wherever its result is used.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()(column)


def text_or_empty(column: str) -> Column:
    """Cast the column to string, treating null as empty and replacing invalid UTF-8 bytes."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the last segment's end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of integers or booleans. An empty segment sums to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def to_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    """Build an Arrow list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def unpack_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flattened values of an Arrow list array that has no nulls."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return offsets - offsets[0], lists.flatten().to_numpy(zero_copy_only=False)


def to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per segment, without copying ``data``."""
    offsets_buffer = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def unpack_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and bytes of an Arrow string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose weight, excluding the last element, is below ``limit``."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(weights)[:-1] // limit, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])
