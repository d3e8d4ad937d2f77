"""Count each document's private shingles, meaning those that occur in no other document.

Private shingles contribute to no overlap, so a document with many of them has no near-duplicate. This prunes most
of a corpus before any index is built. Shuffling one row per shingle would move several times the corpus size.
Instead, each task emits one packed row (a cell) per hash bucket and document slice, at six bytes per shingle, and
each bucket returns the owners of the shingles that occur once. Shingles are deduplicated within a slice before
the shuffle, so boilerplate does not skew the buckets.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from daycast.llm.corpus import DOC_ID, TEXT
from daycast.llm.ragged import Ragged, run_start_mask
from daycast.llm.shingles import HASH_BITS, shingle_sets
from daycast.llm.tasks import map_batches, map_numbered_groups, slice_batches
from daycast.session import shuffle_partitions

TEXT_BYTES_PER_BUCKET = 16 << 20

# A cell stores each hash's low bits and its owner: the index in the slice of the only document that contains it.
_TAIL, _OWNER = "<u4", "<u2"
_MULTIPLE_OWNERS = 0xFFFF

_SIZE_SCHEMA = pa.schema({DOC_ID: pa.int64(), "n_shingles": pa.int64()})
# Each slice also emits one metadata cell without shingles, whose ``roster`` lists the slice's documents.
_OWNER_SCHEMA = pa.schema(
    {
        "slice": pa.int64(),
        "owners": pa.binary(),
        "roster": pa.list_(pa.struct(_SIZE_SCHEMA)),
    }
)
_CELL_SCHEMA = pa.schema(
    [("bucket", pa.int32()), ("tails", pa.binary()), *_OWNER_SCHEMA]
)
_COUNT_SCHEMA = _SIZE_SCHEMA.append(pa.field("n_private", pa.int64()))


def count_private_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``n_shingles`` and ``n_private`` for each row of ``doc_id`` and non-null ``text``.

    ``n_private`` is a lower bound, because shingles that collide on both bucket and low hash bits count as shared.
    """
    total_bytes = texts.agg(F.zeroifnull(F.sum(F.octet_length(TEXT)))).first()[0]
    n_partitions = shuffle_partitions(texts.sparkSession)
    buckets = n_partitions * max(
        1, math.ceil(total_bytes / (TEXT_BYTES_PER_BUCKET * n_partitions))
    )
    # Sort so that a retried task produces the same slices as the lost attempt.
    sorted_texts = texts.sortWithinPartitions(DOC_ID, TEXT)
    cells = map_batches(
        sorted_texts, partial(_bucket_shingles, shingle_words, buckets), _CELL_SCHEMA
    )
    private_owners = map_numbered_groups(
        cells, "bucket", _filter_private_shingles, _OWNER_SCHEMA
    )
    return private_owners.groupBy("slice").applyInArrow(
        _count_by_owner, from_arrow_schema(_COUNT_SCHEMA)
    )


def _occurs_once(sorted_values: np.ndarray) -> np.ndarray:
    is_run_start = run_start_mask(sorted_values)
    return is_run_start & np.roll(is_run_start, -1)


def _bucket_shingles(
    shingle_words: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    for slice_id, documents in enumerate(slice_batches(batches), partition_id << 32):
        shingles = shingle_sets(documents[TEXT], shingle_words)
        doc_sizes = pa.StructArray.from_arrays(
            [documents[DOC_ID], pa.array(shingles.lengths)], _SIZE_SCHEMA.names
        )
        metadata = pa.ListArray.from_arrays([0, len(doc_sizes)], doc_sizes)
        yield pa.record_batch(
            [
                [hash((partition_id, slice_id)) % buckets],
                [b""],
                [slice_id],
                [b""],
                metadata,
            ],
            schema=_CELL_SCHEMA,
        )

        order = np.argsort(shingles.values)
        hashes = shingles.values[order]
        is_run_start = run_start_mask(hashes)
        owners = np.where(
            _occurs_once(hashes), shingles.owners()[order], _MULTIPLE_OWNERS
        )[is_run_start]
        hashes = hashes[is_run_start]
        bucket_ids = (hashes >> 32) * buckets >> (HASH_BITS - 32)
        starts = np.flatnonzero(run_start_mask(bucket_ids))
        offsets = np.append(starts, len(hashes))
        cells = {
            "bucket": bucket_ids[starts],
            "tails": Ragged(hashes, offsets).to_binary(_TAIL),
            "slice": np.full(len(starts), slice_id),
            "owners": Ragged(owners, offsets).to_binary(_OWNER),
            "roster": pa.nulls(len(starts), metadata.type),
        }
        yield pa.record_batch(cells, schema=_CELL_SCHEMA)


def _filter_private_shingles(cells: pa.Table) -> pa.Table:
    low_bits = Ragged.from_binary(cells["tails"], _TAIL).values
    owners = Ragged.from_binary(cells["owners"], _OWNER)
    order = np.argsort(low_bits)
    is_private = owners.values != _MULTIPLE_OWNERS
    is_private[order[~_occurs_once(low_bits[order])]] = False
    return pa.table(
        [cells["slice"], owners.filter(is_private).to_binary(_OWNER), cells["roster"]],
        schema=_OWNER_SCHEMA,
    )


def _count_by_owner(answers: pa.Table) -> pa.Table:
    doc_sizes = answers["roster"].drop_null()[0].values
    private_counts = np.bincount(
        Ragged.from_binary(answers["owners"], _OWNER).values, minlength=len(doc_sizes)
    )
    return pa.table([*doc_sizes.flatten(), private_counts], schema=_COUNT_SCHEMA)
