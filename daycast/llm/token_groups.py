"""Task-side operations on groups of similar shingle sets: build groups, filter candidates, and verify matches.

A group stores the sorted union of its members' tokens, and each member as a bitset over that union.
A member's ``label`` is the id of a document known to be in the same connected component.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from daycast.llm.corpus import DOC_ID
from daycast.llm.ragged import Ragged, concat_ranges

_INDEX_ENTRY_TYPE = pa.struct(
    {"token": pa.int64(), "smallest": pa.int64(), "largest_partner": pa.int64()}
)
_MEMBERS_TYPE = pa.struct(
    {"labels": pa.list_(pa.int64()), "sizes": pa.list_(pa.int64()), "bits": pa.binary()}
)

GROUP_SCHEMA = pa.schema(
    {
        "anchor": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "union": pa.binary(),
        "members": _MEMBERS_TYPE,
        "entries": pa.list_(_INDEX_ENTRY_TYPE),
    }
)
CANDIDATE_SCHEMA = pa.schema({"group_id": pa.int64(), "queries": _MEMBERS_TYPE})
EDGE_SCHEMA = pa.schema({DOC_ID: pa.int64(), "partner": pa.int64()})


@dataclass(frozen=True)
class Threshold:
    """A Jaccard threshold as a ratio of integers. Its predicates accept NumPy arrays or Spark columns."""

    numerator: int
    denominator: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        ratio = Fraction(similarity).limit_denominator(1_000_000)
        if not 0 < ratio <= 1:
            raise ValueError("The similarity must be above 0 and at most 1.")
        return cls(ratio.numerator, ratio.denominator)

    def links(self, overlap, size, other_size):
        """Return whether two sets with this overlap meet the threshold."""
        return (
            overlap * (self.numerator + self.denominator)
            >= (size + other_size) * self.numerator
        )

    def within_reach(self, overlap, size):
        """Return whether this overlap meets the threshold in the best case, where the other set is a subset."""
        return self.links(overlap, size, overlap)

    def largest_partner(self, overlap: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Return the maximum size of the other set for which this overlap meets the threshold."""
        return overlap * (self.numerator + self.denominator) // self.numerator - size


@dataclass(frozen=True)
class _Members:
    labels: np.ndarray
    sizes: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(
        cls, labels: np.ndarray, sizes: np.ndarray, token_matrix: np.ndarray
    ) -> "_Members":
        packed = np.packbits(token_matrix, axis=1)
        words = np.zeros((len(token_matrix), (packed.shape[1] + 7) // 8), np.uint64)
        words.view(np.uint8)[:, : packed.shape[1]] = packed
        return cls(labels.copy(), sizes, words)

    @classmethod
    def read(cls, value: pa.StructScalar) -> "_Members":
        labels, sizes = (
            value[name].values.to_numpy().copy() for name in ("labels", "sizes")
        )
        return cls(
            labels,
            sizes,
            np.frombuffer(value["bits"].as_py(), np.uint64).reshape(len(labels), -1),
        )

    def as_value(self) -> dict:
        return {"labels": self.labels, "sizes": self.sizes, "bits": self.bits.tobytes()}

    def holds(self) -> np.ndarray:
        return np.unpackbits(self.bits.view(np.uint8), axis=1)

    def connect(self, bits: np.ndarray, size: int, threshold: Threshold) -> set[int]:
        """Return the labels of the members that match the given set, and merge their components in place."""
        overlaps = np.bitwise_count(self.bits & bits).sum(axis=1, dtype=np.int64)
        matched_labels = set(
            self.labels[threshold.links(overlaps, size, self.sizes)].tolist()
        )
        if len(matched_labels) > 1:
            self.labels[(self.labels[:, None] == list(matched_labels)).any(axis=1)] = (
                min(matched_labels)
            )
        return matched_labels


def build_groups(threshold: Threshold, shingle_sets: pa.Table) -> pa.Table:
    """Compare a bounded batch of similar sets pairwise, and split it into at most two groups.

    One contains the sets connected to the family's anchor and has ``anchor`` set. The other contains the rest.
    """
    doc_ids = shingle_sets[DOC_ID].to_numpy()
    sizes = shingle_sets["size"].to_numpy()
    tokens = shingle_sets["tokens"].combine_chunks()
    flat_tokens = Ragged.from_lists(tokens)
    union, column_indices = np.unique(flat_tokens.values, return_inverse=True)
    token_matrix = np.zeros((len(doc_ids), len(union)), bool)
    token_matrix[flat_tokens.owners(), column_indices] = True

    members = _Members.of(doc_ids, sizes, token_matrix)
    for bits, size in zip(members.bits, sizes):
        members.connect(bits, size, threshold)

    anchor = shingle_sets["anchor"][0].as_py()
    in_anchor_component = (
        members.labels == members.labels[shingle_sets["set_no"].to_numpy() == anchor][0]
    )
    groups = []
    for row_mask, group_anchor in (
        (in_anchor_component, anchor),
        (~in_anchor_component, None),
    ):
        if row_mask.any():
            token_mask = token_matrix[row_mask].any(axis=0)
            group = _Members.of(
                members.labels[row_mask],
                sizes[row_mask],
                token_matrix[row_mask][:, token_mask],
            )
            entries = _build_index_entries(
                Ragged.from_lists(tokens.filter(row_mask)), sizes[row_mask], threshold
            )
            values = [
                [group_anchor],
                [doc_ids[row_mask]],
                [union[token_mask].tobytes()],
                [group.as_value()],
                entries,
            ]
            groups.append(pa.record_batch(values, schema=GROUP_SCHEMA))
    return pa.Table.from_batches(groups)


def _build_index_entries(
    sorted_tokens: Ragged, sizes: np.ndarray, threshold: Threshold
) -> pa.ListArray:
    """Build the group's inverted index entries for prefix filtering. Tokens must be sorted rarest first.

    The overlap of two sets is at most the length of the suffix starting at their rarest shared token. Only tokens
    in a set's prefix leave a long enough suffix, and each of them bounds the size of a matching set.
    """
    suffix_lengths = -concat_ranges(-sorted_tokens.lengths, sorted_tokens.lengths)
    set_sizes = sizes[sorted_tokens.owners()]
    in_prefix = threshold.within_reach(suffix_lengths, set_sizes)
    tokens, indices = np.unique(sorted_tokens.values[in_prefix], return_inverse=True)
    min_sizes = np.full(len(tokens), sizes.max())
    max_match_sizes = np.zeros(len(tokens), np.int64)
    np.minimum.at(min_sizes, indices, set_sizes[in_prefix])
    np.maximum.at(
        max_match_sizes,
        indices,
        threshold.largest_partner(suffix_lengths[in_prefix], set_sizes[in_prefix]),
    )
    entries = pa.StructArray.from_arrays(
        [tokens, min_sizes, max_match_sizes], fields=list(_INDEX_ENTRY_TYPE)
    )
    return pa.ListArray.from_arrays([0, len(tokens)], entries)


def bound_overlaps(
    threshold: Threshold, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Filter queries by their overlap with a group's union, and re-encode the candidates as bitsets over it.

    Overlap with the union is an upper bound on overlap with any member, so pruned queries cannot match the group.
    """
    for batch in batches:
        for pair in batch.to_struct_array():
            queries = _Members.read(pair["queries"])
            query_union, group_union = (
                np.frombuffer(pair[key].as_py(), np.int64)
                for key in ("query_union", "union")
            )
            _, query_idx, group_idx = np.intersect1d(
                query_union, group_union, assume_unique=True, return_indices=True
            )
            shared_tokens = queries.holds()[:, query_idx]
            max_overlap = np.minimum(
                shared_tokens.sum(axis=1, dtype=np.int64), pair["largest"].as_py()
            )
            can_match = threshold.links(
                max_overlap,
                queries.sizes,
                np.maximum(max_overlap, pair["smallest"].as_py()),
            )
            if can_match.any():
                token_matrix = np.zeros((can_match.sum(), len(group_union)), bool)
                token_matrix[:, group_idx] = shared_tokens[can_match]
                candidates = _Members.of(
                    queries.labels[can_match], queries.sizes[can_match], token_matrix
                )
                yield pa.record_batch(
                    [[pair["group_id"].as_py()], [candidates.as_value()]],
                    schema=CANDIDATE_SCHEMA,
                )


def open_groups(
    threshold: Threshold, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify candidate queries against every member, and yield enough edges to preserve connected components."""
    for batch in batches:
        edges = set()
        for pair in batch.to_struct_array():
            queries, members = _Members.read(pair["queries"]), _Members.read(
                pair["members"]
            )
            for label, bits, size in zip(
                queries.labels.tolist(), queries.bits, queries.sizes
            ):
                edges.update(
                    (label, matched_label)
                    for matched_label in members.connect(bits, size, threshold)
                )
        if edges:
            yield pa.record_batch(list(zip(*edges)), schema=EDGE_SCHEMA)
