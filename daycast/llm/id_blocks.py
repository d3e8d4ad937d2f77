"""Range-partition a corpus by ID into blocks of roughly equal text size.

Boundaries come from exact running sums rather than sampling, so they are deterministic across runs and clusters.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daycast.functions.expressions import as_column
from daycast.llm.corpus import DOC_ID, TEXT
from daycast.llm.tasks import ROW_BYTES
from daycast.operators.ordering import with_running_sums_and_lags

# Block size grows as needed to stay within this count, which caps the boundary array at 32 MB.
MAX_BLOCKS = 1 << 22


def id_sort_key(key: Column | str = DOC_ID) -> Column:
    """Return a sort key for the document ID or another integer ``key``, with nulls last."""
    return F.coalesce(as_column(key).cast("bigint"), F.lit(np.iinfo(np.int64).max))


def compute_block_boundaries(
    docs: DataFrame, block_bytes: int, key: Column | str = DOC_ID
) -> np.ndarray:
    """Return each block's inclusive upper bound as an ``id_sort_key`` value, in ascending order.

    An ID whose text spans several blocks appears once for each block that it ends.
    """
    size_bytes = F.sum(F.zeroifnull(F.octet_length(TEXT)).cast("bigint") + ROW_BYTES)
    sizes_by_id = docs.groupBy(id_sort_key(key).alias("place")).agg(
        size_bytes.alias("bytes")
    )
    block_size_sql = f"greatest({block_bytes}, total_bytes div {MAX_BLOCKS} + 1)"
    boundaries_crossed = F.expr(
        f"running_bytes div {block_size_sql} - (running_bytes - bytes) div {block_size_sql}"
    )
    is_last = (F.col("running_bytes") == F.col("total_bytes")).cast("bigint")
    running_totals = with_running_sums_and_lags(sizes_by_id, ["place"], sums=["bytes"])
    boundaries = running_totals.select(
        F.explode(
            F.array_repeat("place", F.greatest(boundaries_crossed, is_last).cast("int"))
        )
    )
    return np.sort(boundaries.toArrow().column(0).to_numpy())
