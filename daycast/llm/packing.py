"""Pack documents, in a given order, into training sequences with little padding.

Texts are tokenized map-side, and the token ids are shuffled once into blocks of consecutive documents.
Each block is split optimally by ``window_cuts``. Packing blocks independently adds less than one sequence per block.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daycast.llm.corpus import DOC_ID, TEXT, sanitize_text
from daycast.llm.id_blocks import compute_block_boundaries, id_sort_key
from daycast.llm.ragged import Ragged
from daycast.llm.tasks import map_batches, map_numbered_groups, slice_batches
from daycast.llm.tokenizer import Tokenizer
from daycast.llm.window_cuts import CutPenalties, find_optimal_cuts, find_candidate_cuts

WINDOW = 4096
END_OF_DOCUMENT = 2
BLOCK_BYTES = 4 << 20
ID_FORMAT = "<u4"

# Matches tokens that end a sentence.
_SENTENCE_END_PATTERN = r"""[.!?。！？]["')\]]*$"""

_PIECE_TYPE = pa.struct(
    dict.fromkeys(
        [DOC_ID, "occurrence", "start", "length", "doc_tokens", "offset"], pa.int64()
    )
)
_ENCODED_SCHEMA = pa.schema(
    {"block": pa.int32(), "place": pa.int64(), DOC_ID: pa.int64(), "ids": pa.binary()}
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(_PIECE_TYPE),
    }
)


def pack(
    docs: DataFrame,
    tokenizer: Tokenizer,
    window: int = WINDOW,
    end_id: int = END_OF_DOCUMENT,
    penalties: CutPenalties = CutPenalties(),
    block_bytes: int = BLOCK_BYTES,
    order: Column | str = DOC_ID,
) -> DataFrame:
    """Return one row per packed sequence: ``sequence_id``, ``n_tokens``, ``ids``, ``pieces`` and ``padded_length``.

    ``ids`` holds unpadded little-endian 32-bit token ids. Sequence ids increase in document order but are not
    consecutive. Every row of ``docs`` is packed without truncation and followed by ``end_id``, so a null or empty
    text yields only that token. Rows with a null document id sort last. Rows with duplicate ids are all packed, and
    their pieces are distinguished by ``occurrence``, which is unique per input row. Other columns are ignored.
    The output is deterministic.

    ``order`` may be any deterministic integer expression over a row. Ordering by a hash of the document id and copy
    index shuffles a data mix at no extra cost, so that copies of a document do not share a sequence.
    """
    if window < 1:
        raise ValueError("The window must hold at least one token.")
    vocabulary = tokenizer.spellings()
    ends_sentence = np.zeros(max(len(vocabulary), end_id + 1), bool)
    ends_sentence[: len(vocabulary)] = pc.match_substring_regex(
        pa.array(vocabulary), _SENTENCE_END_PATTERN
    )
    shuffle_dtype = "<u2" if len(ends_sentence) <= 1 << 16 else ID_FORMAT

    texts = docs.select(
        F.col(DOC_ID).cast("bigint"),
        id_sort_key(order).alias("place"),
        sanitize_text().alias(TEXT),
    )
    encode = partial(
        _encode,
        tokenizer,
        end_id,
        shuffle_dtype,
        compute_block_boundaries(docs, block_bytes, order),
    )
    pack_block = partial(_pack_block, shuffle_dtype, ends_sentence, window, penalties)
    sequences = map_numbered_groups(
        map_batches(texts, encode, _ENCODED_SCHEMA),
        "block",
        pack_block,
        _SEQUENCE_SCHEMA,
    )
    return sequences.withColumn(
        "padded_length", _padded_length(F.col("n_tokens"), window)
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece: ``start`` in the document, ``offset`` in the sequence, ``length`` and ``ids``."""
    width = np.dtype(ID_FORMAT).itemsize
    piece_ids = F.substring(
        "ids",
        (F.col("offset") * width + 1).cast("int"),
        (F.col("length") * width).cast("int"),
    )
    return sequences.select("sequence_id", F.inline("pieces"), "ids").withColumn(
        "ids", piece_ids
    )


def _padded_length(n_tokens: Column, window: int) -> Column:
    """Return ``window``, or ``n_tokens`` if it is a power of two, since those lengths get their own batch shape."""
    return F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(window)


def _encode(
    tokenizer: Tokenizer,
    end_id: int,
    in_transit: str,
    ends: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    copy_counts = Counter()
    for documents in slice_batches(batches):
        sort_keys = documents["place"].to_numpy()
        block_ids = np.searchsorted(ends, sort_keys)
        # Spread the rows of a skewed key across the blocks it spans, independently of input order.
        blocks_spanned = np.searchsorted(ends, sort_keys, "right") - block_ids
        for row in np.flatnonzero(blocks_spanned > 1):
            text_hash = xxhash.xxh3_64_intdigest(documents[TEXT][row].as_buffer())
            copy_counts[sort_keys[row], text_hash] += 1
            block_ids[row] += (
                text_hash + copy_counts[sort_keys[row], text_hash]
            ) % int(blocks_spanned[row])

        ids = tokenizer.encode(documents[TEXT])
        terminated = Ragged(
            np.insert(ids.values, ids.offsets[1:], end_id),
            ids.offsets + np.arange(len(ids.offsets)),
        )
        yield pa.record_batch(
            [block_ids, sort_keys, documents[DOC_ID], terminated.to_binary(in_transit)],
            schema=_ENCODED_SCHEMA,
        )


def _pack_block(
    in_transit: str,
    ends_sentence: np.ndarray,
    window: int,
    penalties: CutPenalties,
    block: pa.Table,
) -> pa.Table:
    block = block.sort_by([(name, "ascending") for name in ("place", DOC_ID, "ids")])
    tokens = Ragged.from_binary(block["ids"], in_transit)
    sentence_ends = np.flatnonzero(ends_sentence[tokens.values]) + 1
    positions, costs = find_candidate_cuts(
        tokens.offsets[1:], sentence_ends, window, penalties
    )
    cuts = np.array(find_optimal_cuts(positions.tolist(), costs.tolist(), window))

    boundaries = np.union1d(cuts, tokens.offsets)
    starts = boundaries[:-1]
    doc_indices = np.searchsorted(tokens.offsets, starts, "right") - 1
    base_id = block["block"][0].as_py() << 32
    pieces = {
        DOC_ID: block[DOC_ID].combine_chunks().take(doc_indices),
        "occurrence": base_id + doc_indices,
        "start": starts - tokens.offsets[doc_indices],
        "length": np.diff(boundaries),
        "doc_tokens": tokens.lengths[doc_indices],
        "offset": starts - cuts[np.searchsorted(cuts, starts, "right") - 1],
    }
    list_offsets = pa.array(np.searchsorted(boundaries, cuts), pa.int32())
    sequences = {
        "sequence_id": base_id + np.arange(len(cuts) - 1),
        "n_tokens": np.diff(cuts),
        "ids": Ragged(tokens.values, cuts).to_binary(ID_FORMAT),
        "pieces": pa.ListArray.from_arrays(
            list_offsets, pa.record_batch(pieces).to_struct_array()
        ),
    }
    return pa.table(sequences, schema=_SEQUENCE_SCHEMA)
