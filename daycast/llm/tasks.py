"""Run Arrow and NumPy code inside Spark tasks, on slices of bounded size."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

import daycast
from daycast.llm.corpus import TEXT, sanitize_text
from daycast.session import shuffle_partitions
from daycast.storage import new_scratch_path, write_file

SLICE_BYTES = 4 << 20
# Per-row overhead added to the text size. It caps a slice of empty texts at 32,768 rows.
ROW_BYTES = 128

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_prepared_sessions = weakref.WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to Python workers, and cap the Arrow batch size unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, SLICE_BYTES * 7 // 8)
    package_dir = Path(daycast.__file__).parent
    if spark.sparkContext in _prepared_sessions or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'daycast')}.zip"
    write_file(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _prepared_sessions.add(spark.sparkContext)


@contextmanager
def _release_arrow_memory() -> Iterator[None]:
    """Release unused Arrow memory afterwards. Workers are reused, so the pool would withhold it from later stages."""
    yield
    pa.default_memory_pool().release_unused()


def split_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous slices whose total size, excluding the last item, is below ``limit``."""
    boundaries = (
        np.flatnonzero(np.diff((np.cumsum(sizes, dtype=np.int64) - sizes) // limit)) + 1
    )
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(sizes)])
    ]


def _split_texts_by_size(texts: pa.Array) -> list[slice]:
    return split_by_size(pc.binary_length(texts).to_numpy() + ROW_BYTES, SLICE_BYTES)


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with up to roughly ``SLICE_BYTES`` of ``text``. A single text is never split."""
    return (
        batch[rows] for batch in batches for rows in _split_texts_by_size(batch[TEXT])
    )


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: pa.DataType, text: Column | str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, passing it slices of complete, non-null texts."""
    return _make_sliced_udf(func, return_type, _split_texts_by_size)(
        sanitize_text(text)
    )


def compress_text(text: Column | str) -> Column:
    """Compress each text into a Zstandard frame.

    This halves the shuffle size for prose, which Spark's default codec barely compresses.
    """

    def compress(texts: pa.Array) -> pa.Array:
        compress_frame = zstandard.ZstdCompressor(level=1).compress
        return pa.array(
            map(compress_frame, texts.cast(pa.binary()).to_numpy(zero_copy_only=False)),
            pa.binary(),
        )

    return map_texts(compress, pa.binary(), text)


def map_compressed(
    func: Callable[[pa.Array], pa.Array], return_type: pa.DataType, frames: Column | str
) -> Column:
    """Like ``map_texts``, but for the output of ``compress_text``. Only one slice is decompressed at a time."""

    def split_frames(compressed: pa.Array) -> list[slice]:
        sizes = np.fromiter(
            map(
                zstandard.frame_content_size, compressed.to_numpy(zero_copy_only=False)
            ),
            np.int64,
        )
        return split_by_size(sizes + ROW_BYTES, SLICE_BYTES)

    def decompress_and_apply(compressed: pa.Array) -> pa.Array:
        decompress_frame = zstandard.ZstdDecompressor().decompress
        return func(
            pa.array(
                map(decompress_frame, compressed.to_numpy(zero_copy_only=False)),
                pa.string(),
            )
        )

    return _make_sliced_udf(decompress_and_apply, return_type, split_frames)(frames)


def _make_sliced_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    get_slices: Callable[[pa.Array], list[slice]],
) -> Callable[[Column | str], Column]:
    prepare_workers(SparkSession.active())

    @F.arrow_udf(from_arrow_type(return_type))
    def process_slices(values: pa.Array) -> pa.Array:
        with _release_arrow_memory():
            return pa.concat_arrays(
                [func(values[rows]).cast(return_type) for rows in get_slices(values)]
            )

    return process_slices


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: pa.Schema,
) -> DataFrame:
    """Stream each partition's record batches through ``func``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with _release_arrow_memory():
            yield from func(batches)

    prepare_workers(df.sparkSession)
    return df.mapInArrow(process_partition, from_arrow_schema(schema))


def map_numbered_groups(
    df: DataFrame,
    group_col: str,
    func: Callable[[pa.Table], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to groups of bounded size. Consecutive group ids distribute them evenly across partitions."""

    def process_group(group: pa.Table) -> pa.Table:
        with _release_arrow_memory():
            return func(group)

    prepare_workers(df.sparkSession)
    repartitioned = df.repartitionById(shuffle_partitions(df.sparkSession), group_col)
    return repartitioned.groupBy(group_col).applyInArrow(
        process_group, from_arrow_schema(schema)
    )
