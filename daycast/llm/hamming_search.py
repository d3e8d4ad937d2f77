"""Exact top-k search over binary codes.

The corpus is hash-partitioned into shards and the queries into blocks, both of bounded size. Each (shard, block)
pair is searched with a ``MultiIndex``, and the per-shard results are merged into a global top-k for each query.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from daycast.functions.expressions import as_column
from daycast.llm.multi_index import MultiIndex
from daycast.llm.ragged import Ragged
from daycast.llm.tasks import prepare_workers
from daycast.storage import stored

DEFAULT_TOP_K = 10
SHARD_BYTES = 32 << 20
BLOCK_BYTES = 16 << 20

# Minimum number of shards and of blocks, so that small searches still run in parallel.
_MIN_SPLITS = 3
_ID_BYTES, _HIT_BYTES = 24, 20
_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "neighbour_id": pa.int64(), "distance": pa.int32()}
)


def binary_quantize(vector: Column | str) -> Column:
    """Quantize each element to one bit, set if positive, and pad to whole bytes. Null and NaN elements give 0."""
    vector = as_column(vector)

    def encode_byte(offset: Column) -> Column:
        bits = (F.nanvl(F.get(vector, offset + i), F.lit(0.0)) > 0 for i in range(8))
        return F.lpad(
            F.hex(
                sum(
                    F.when(bit, 128 >> position).otherwise(0)
                    for position, bit in enumerate(bits)
                )
            ),
            2,
            "0",
        )

    offsets = F.sequence(F.lit(0), F.array_size(vector) - 1, F.lit(8))
    return F.when(
        F.array_size(vector) > 0,
        F.unhex(F.array_join(F.transform(offsets, encode_byte), "")),
    )


def find_nearest_neighbours(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = DEFAULT_TOP_K,
    id_col: str = "vec_id",
    code_col: str = "code",
    skip_own_id: bool = False,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find each query's ``k`` nearest neighbours by Hamming distance.

    The output columns are ``query_id``, ``rank`` (1-based), ``neighbour_id`` and ``distance``.

    Both inputs need an integer ``id_col`` and a binary ``code_col``; other columns are ignored. Ties are broken by
    the smaller ID. Only codes of the same length are compared, so a query may return fewer than ``k`` rows. Rows
    with a null ID or a null or empty code are dropped. Rows are deduplicated by ID, keeping the smallest code.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    prepare_workers(corpus.sparkSession)
    search_k = k + skip_own_id
    # Only the search_k smallest IDs per code can be neighbours. Spark applies this limit before the shuffle.
    row_number = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    corpus_codes = stored(
        _prepare_codes(corpus, id_col, code_col)
        .withColumn("place", row_number)
        .where(F.col("place") <= search_k)
        .drop("place")
    )
    query_codes = stored(_prepare_codes(queries, id_col, code_col))

    num_shards = _count_splits(corpus_codes, _ID_BYTES, shard_bytes)
    num_blocks = _count_splits(query_codes, _HIT_BYTES * search_k, block_bytes)
    grouped_corpus = _replicate_to_grid(
        corpus_codes, "shard", num_shards, "block", num_blocks
    )
    cogrouped = grouped_corpus.cogroup(
        _replicate_to_grid(query_codes, "block", num_blocks, "shard", num_shards)
    )
    hits = cogrouped.applyInArrow(
        lambda shard, block: _search(shard, block, search_k),
        from_arrow_schema(_NEIGHBOUR_SCHEMA),
    )

    if skip_own_id:
        hits = hits.where("query_id != neighbour_id")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    )
    return hits.select(
        "query_id", rank.alias("rank"), "neighbour_id", "distance"
    ).where(F.col("rank") <= k)


def _prepare_codes(df: DataFrame, id_col: str, code_col: str) -> DataFrame:
    codes = df.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(code_col).alias("code")
    )
    return (
        codes.where(F.col("id").isNotNull() & (F.length("code") > 0))
        .groupBy("id")
        .agg(F.min("code").alias("code"))
    )


def _count_splits(df: DataFrame, bytes_per_row: int, split_bytes: int) -> int:
    total_bytes = df.agg(F.zeroifnull(F.sum(F.length("code") + bytes_per_row))).first()[
        0
    ]
    return max(_MIN_SPLITS, math.ceil(total_bytes / split_bytes))


def _replicate_to_grid(
    df: DataFrame,
    bucket_col: str,
    num_buckets: int,
    replica_col: str,
    num_replicas: int,
) -> GroupedData:
    """Hash each row to one ``bucket_col`` value and replicate it across all ``replica_col`` values."""
    bucketed = df.withColumns(
        {
            bucket_col: F.pmod(F.hash("id", "code"), F.lit(num_buckets)),
            "width": F.length("code"),
        }
    )
    replicated = bucketed.withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    )
    # The rows are small but expensive to search, so set the partition count to stop AQE from coalescing by size.
    return replicated.repartition(
        num_buckets * num_replicas, "shard", "block", "width"
    ).groupBy("shard", "block", "width")


def _search(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    if not shard.num_rows or not block.num_rows:
        return _NEIGHBOUR_SCHEMA.empty_table()
    shard = shard.sort_by("id")
    codes, queries = (
        Ragged.from_binary(table["code"], "u1").values.reshape(len(table), -1)
        for table in (shard, block)
    )
    distances, indices = MultiIndex(codes).nearest(queries, k)
    query_ids = np.repeat(block["id"].to_numpy(), indices.shape[1])
    return pa.table(
        [query_ids, shard["id"].to_numpy()[indices.ravel()], distances.ravel()],
        schema=_NEIGHBOUR_SCHEMA,
    )
