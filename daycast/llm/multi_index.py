"""Exact k-NN search over one shard of binary codes, using multi-index hashing (Norouzi, Punjani and Fleet, 2014).

Codes are split into ``m`` segments, each with its own hash table. Step ``r`` probes table ``r % m`` for keys at Hamming
distance exactly ``r // m`` from the query's key. Any code not found in steps 0 to ``r`` differs in more than ``r``
bits, so a query can stop as soon as its k-th smallest verified distance is at most ``r``, ties included.
"""

import math
from collections.abc import Iterator

import numpy as np

from daycast.llm.ragged import lengths_to_offsets, concat_ranges, run_start_mask
from daycast.llm.tasks import split_by_size

_MIN_SEGMENT_BITS = 4
_LOOKUPS_AT_ONCE = 1 << 19


def _words(codes: np.ndarray) -> np.ndarray:
    """Zero-pad rows of bytes and reinterpret them as rows of 64-bit words."""
    return np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8))).view(np.uint64)


class MultiIndex:
    """An index of byte-packed binary codes. Segments have about log2(rows) bits, so a bucket holds about one code."""

    def __init__(self, codes: np.ndarray):
        self._words = _words(codes)
        self._bits = 8 * codes.shape[1]
        segment_bits = max(_MIN_SEGMENT_BITS, len(codes).bit_length())
        self._segments = np.array_split(
            np.arange(self._bits), math.ceil(self._bits / segment_bits)
        )
        self._tables = [
            (
                np.argsort(keys, kind="stable"),
                lengths_to_offsets(np.bincount(keys, minlength=1 << len(segment))),
            )
            for segment, keys in zip(self._segments, self._keys(codes))
        ]

    def nearest(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the Hamming distances and row indices of each query's ``k`` nearest codes, or all codes if fewer exist.

        Ties are broken by lowest row index.
        """
        n_codes = len(self._words)
        query_words = _words(queries)
        keys = self._keys(queries)
        # Encode each hit as distance * n_codes + row, so that hits sort by distance and then by row.
        top_k = np.full((len(queries), min(k, n_codes)), (self._bits + 1) * n_codes)
        active_queries = np.arange(len(queries))
        for step in range(self._bits + 1):
            radius, table_index = divmod(step, len(self._segments))
            for query_ids, rows in self._look_up(
                table_index, keys[table_index][active_queries], radius
            ):
                query_ids = active_queries[query_ids]
                hits = (
                    np.bitwise_count(self._words[rows] ^ query_words[query_ids]).sum(
                        axis=1, dtype=np.int64
                    )
                    * n_codes
                    + rows
                )
                is_better = hits < top_k[query_ids, -1]
                _merge(top_k, query_ids[is_better], hits[is_better])
            active_queries = active_queries[top_k[active_queries, -1] // n_codes > step]
            if not len(active_queries):
                break
        return np.divmod(top_k, n_codes)

    def _keys(self, codes: np.ndarray) -> list[np.ndarray]:
        keys = []
        for segment in self._segments:
            key = np.zeros(len(codes), np.int32)
            for bit in segment.tolist():
                key = key << 1 | codes[:, bit // 8] >> (7 - bit % 8) & 1
            keys.append(key)
        return keys

    def _look_up(
        self, table_index: int, keys: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of indices into ``keys`` and the rows whose segment is at Hamming distance ``radius``."""
        rows, offsets = self._tables[table_index]
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(len(offsets) - 1)) == radius
        )
        for key_slice in split_by_size(
            np.full(len(keys), len(flip_masks)), _LOOKUPS_AT_ONCE
        ):
            buckets = (keys[key_slice, None] ^ flip_masks).ravel()
            starts = offsets[buckets]
            sizes = offsets[buckets + 1] - starts
            nonempty_probes = np.flatnonzero(sizes)
            for probe_slice in split_by_size(sizes[nonempty_probes], _LOOKUPS_AT_ONCE):
                probes = nonempty_probes[probe_slice]
                key_indices = np.repeat(
                    key_slice.start + probes // len(flip_masks), sizes[probes]
                )
                yield key_indices, rows[concat_ranges(starts[probes], sizes[probes])]


def _merge(top_k: np.ndarray, query_ids: np.ndarray, hits: np.ndarray) -> None:
    """Merge hits in place into the ascending rows of ``top_k``, deduplicating codes found in multiple tables."""
    updated_ids = query_ids[run_start_mask(query_ids)]
    k = top_k.shape[1]
    query_ids = np.concatenate([np.repeat(updated_ids, k), query_ids])
    hits = np.concatenate([top_k[updated_ids].ravel(), hits])
    order = np.lexsort((hits, query_ids))
    order = order[run_start_mask(query_ids[order]) | run_start_mask(hits[order])]
    query_ids, hits = query_ids[order], hits[order]
    rank = np.arange(len(query_ids)) - np.searchsorted(query_ids, query_ids)
    top_k[query_ids[rank < k], rank[rank < k]] = hits[rank < k]
