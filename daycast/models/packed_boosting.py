"""Train a ``GBTRegressor`` on large datasets by packing rows into blocks of bin indices.

MLlib caches several objects per row and scans them at every level of every tree. A packed row takes one or two bytes
per feature, and histogram aggregation is vectorized per block. Non-empty bins are shuffled by node, and only the best
splits are collected to the driver. Binning, gain and stopping criteria match MLlib's, so both produce the same trees.
"""

import math
import pickle
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daycast.models.tree_export import Node, to_mllib_regressor
from daycast.models.workers import reduce_gc_overhead
from daycast.session import register_pickle_by_value

register_pickle_by_value(__name__)

_SUPPORTED_PARAMS = {
    "maxIter",
    "maxDepth",
    "maxBins",
    "stepSize",
    "minInstancesPerNode",
    "seed",
}
_MIN_ROWS_FOR_BINS = 10_000
# Histograms take 32 bytes per bin per node in each task. Tree levels that exceed this limit run as multiple jobs.
_BINS_PER_JOB = 1 << 22
_TASKS_PER_REDUCER = 4


@dataclass(frozen=True)
class _FlatTree:
    """A tree stored as arrays indexed by node ID. The right child is ``left + 1``, and a leaf points to itself."""

    feature: np.ndarray
    last_left: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int


@dataclass(frozen=True)
class _Block:
    """A batch of training rows with per-feature bin indices and the current ensemble predictions."""

    bins: Sequence[np.ndarray]
    target: np.ndarray
    weight: np.ndarray | None = None
    prediction: np.ndarray | None = None

    def nodes(self, tree: _FlatTree) -> np.ndarray:
        bins = np.stack(self.bins)
        row_indices = np.arange(len(self.target))
        node_ids = np.zeros_like(row_indices)
        offsets = tree.feature * len(row_indices)
        for _ in range(tree.depth):
            goes_right = bins.take(
                offsets.take(node_ids) + row_indices
            ) > tree.last_left.take(node_ids)
            node_ids = tree.left.take(node_ids) + goes_right
        return node_ids

    def moments(self) -> np.ndarray:
        """Return two complex rows for the next tree: (weight, count) and weighted (residual, squared residual)."""
        residual = (
            self.target.astype(float)
            if self.prediction is None
            else 2 * (self.target - self.prediction)
        )
        counts, sums = moments = np.empty((2, len(residual)), complex)
        counts.real, counts.imag = 1 if self.weight is None else self.weight, 1
        sums.real = counts.real * residual
        sums.imag = sums.real * residual
        return moments

    def with_tree(self, tree: _FlatTree, learning_rate: float) -> "_Block":
        values = tree.value.take(self.nodes(tree))
        return replace(
            self,
            prediction=(
                values
                if self.prediction is None
                else self.prediction + values * learning_rate
            ),
        )


def can_pack(learner: Estimator) -> bool:
    """Return whether ``learner`` is a squared-error ``GBTRegressor`` with no settings ``fit_packed`` would ignore."""
    if type(learner) is not GBTRegressor:
        return False
    defaults = {
        param.name: value for param, value in GBTRegressor().extractParamMap().items()
    }
    overridden = {
        param.name
        for param, value in learner.extractParamMap().items()
        if defaults.get(param.name) != value
    }
    return overridden <= _SUPPORTED_PARAMS


def compute_bin_thresholds(
    rows: DataFrame,
    input_cols: Sequence[str],
    weight: str | None,
    keys: Sequence[str],
    bins: int,
) -> list[np.ndarray]:
    """Compute candidate split thresholds per feature. As in MLlib, a sample of about ``bins`` squared rows suffices."""
    sample_modulus = math.ceil(rows.count() / max(bins * bins, _MIN_ROWS_FOR_BINS))
    sample_df = rows.filter(F.pmod(F.xxhash64(*keys), F.lit(sample_modulus)) == 0)
    row_weight = (F.col(weight) if weight else F.lit(1.0)).alias("amount")
    exploded_df = sample_df.select(
        F.posexplode(F.array(*input_cols).cast("array<double>")).alias(
            "input", "value"
        ),
        row_weight,
    )
    counts_df = exploded_df.groupBy("input", "value").agg(
        F.sum("amount").alias("amount")
    )

    def compute_feature_thresholds(values: pa.Table) -> pa.Table:
        values = values.sort_by("value")
        midpoints = _quantile_midpoints(
            values["value"].to_numpy(), values["amount"].to_numpy(), bins
        )
        return pa.table(
            {
                "input": values["input"][:1],
                "thresholds": pa.array([midpoints], pa.list_(pa.float64())),
            }
        )

    thresholds = dict(
        counts_df.groupBy("input")
        .applyInArrow(compute_feature_thresholds, "input int, thresholds array<double>")
        .collect()
    )
    return [np.array(thresholds[feature], float) for feature in range(len(input_cols))]


def _quantile_midpoints(
    values: np.ndarray, weights: np.ndarray, bins: int
) -> np.ndarray:
    """Return midpoints of adjacent values: all if they fit in ``bins``, else the next unused one at each quantile."""
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= bins:
        return midpoints
    cum_weights = weights.cumsum()
    steps = np.arange(bins - 1)
    quantiles = np.full(bins - 1, cum_weights[-1] / bins).cumsum()
    nearest_indices = np.searchsorted(
        (cum_weights[:-1] + cum_weights[1:]) / 2, quantiles, "right"
    )
    unique_indices = np.maximum.accumulate(nearest_indices - steps) + steps
    return midpoints[unique_indices[unique_indices < len(midpoints)]]


def fit_packed(
    learner: GBTRegressor, rows: DataFrame, thresholds: Sequence[np.ndarray]
) -> GBTRegressionModel:
    """Fit on feature, target and optional weight columns. Deterministic for a given partitioning and row order."""
    packed_df = rows.mapInArrow(partial(_pack, thresholds=thresholds), "block binary")
    blocks = packed_df.rdd.map(lambda row: _Block(*pickle.loads(row.block)))
    trees = []
    cached_rdds = []
    try:
        for _ in range(max(learner.getMaxIter(), 1)):
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            trees.append(
                _grow_tree(
                    blocks,
                    thresholds,
                    learner.getMaxDepth(),
                    learner.getMinInstancesPerNode(),
                )
            )
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            flat_tree = _flatten_tree(trees[-1], thresholds, learner.getMaxDepth())
            blocks = blocks.map(
                partial(
                    _Block.with_tree,
                    tree=flat_tree,
                    learning_rate=learner.getStepSize(),
                )
            )
            if len(trees) % learner.getCheckpointInterval() == 0:
                blocks.checkpoint()
    finally:
        for blocks in cached_rdds:
            blocks.unpersist()
    return to_mllib_regressor(
        rows.sparkSession, trees, len(thresholds), learner.getStepSize()
    )


def _pack(
    batches: Iterable[pa.RecordBatch], thresholds: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        bins = [
            edges.searchsorted(values).astype(np.min_scalar_type(len(edges)))
            for edges, values in zip(thresholds, columns)
        ]
        target, *weight = columns[len(thresholds) :]
        if not np.isfinite(columns).all() or np.less(weight, 0).any():
            raise ValueError(
                "Inputs, targets and weights must be finite, and weights must not be negative."
            )
        yield pa.record_batch(
            [pa.array([pickle.dumps((bins, target, *weight))])], ["block"]
        )


def _grow_tree(
    blocks: RDD, thresholds: Sequence[np.ndarray], depth: int, min_leaf_rows: int
) -> list[Node]:
    """Grow one tree, level by level."""
    starts = np.cumsum([0, *(len(edges) + 1 for edges in thresholds)])
    nodes_per_job = max(_BINS_PER_JOB // starts[-1], 1)
    num_reducers = math.ceil(blocks.getNumPartitions() / _TASKS_PER_REDUCER)
    tree, frontier = [Node(0.0)], {0: None}
    for level in range(max(depth, 1)):
        flat_tree = _flatten_tree(tree, thresholds, level)
        node_ids = list(frontier)
        splits = {}
        find_splits = partial(
            _find_best_splits,
            moments=frontier,
            starts=starts,
            min_leaf_rows=min_leaf_rows,
        )
        for offset in range(0, len(node_ids), nodes_per_job):
            node_batch = node_ids[offset : offset + nodes_per_job]
            histograms = blocks.mapPartitionsWithIndex(
                partial(
                    _build_histograms, tree=flat_tree, numbers=node_batch, starts=starts
                )
            )
            splits |= (
                histograms.groupByKey(min(len(node_batch), num_reducers), int)
                .mapPartitions(find_splits)
                .collectAsMap()
            )
        frontier = {}
        for node_id, (node_moments, gain, feature, split_bin, children) in sorted(
            splits.items()
        ):
            tree[node_id] = _make_leaf(node_moments)
            if gain > 0 and level < depth:
                split = {
                    "feature": feature,
                    "threshold": float(thresholds[feature][split_bin]),
                    "gain": gain,
                }
                tree[node_id] = tree[node_id]._replace(
                    left=len(tree), right=len(tree) + 1, **split
                )
                for child_moments in children:
                    if abs(_variance(child_moments)) >= np.finfo(float).eps:
                        frontier[len(tree)] = child_moments
                    tree.append(_make_leaf(child_moments))
    return tree


def _make_leaf(moments: np.ndarray) -> Node:
    weight, row_count, total, sum_squares = moments.tolist()
    statistics = {
        "impurity": float(_variance(moments)),
        "sums": (weight, total, sum_squares),
        "rows": int(row_count),
    }
    return Node(total / weight if weight else 0.0, **statistics)


def _flatten_tree(
    tree: Sequence[Node], thresholds: Sequence[np.ndarray], depth: int
) -> _FlatTree:
    def flatten_node(node_id: int, node: Node) -> tuple:
        if node.is_leaf:
            return 0, len(thresholds[0]), node_id, node.value
        return (
            node.feature,
            thresholds[node.feature].searchsorted(node.threshold),
            node.left,
            node.value,
        )

    return _FlatTree(
        *map(
            np.array,
            zip(*(flatten_node(node_id, node) for node_id, node in enumerate(tree))),
        ),
        depth,
    )


def _build_histograms(
    task: int,
    blocks: Iterable[_Block],
    tree: _FlatTree,
    numbers: Sequence[int],
    starts: np.ndarray,
) -> Iterator[tuple[int, tuple]]:
    """Yield the partition index, non-empty bin indices and their moments, keyed by the node IDs in ``numbers``."""
    reduce_gc_overhead()
    total_bins = starts[-1]
    node_offsets = np.full(len(tree.left), -1)
    node_offsets[numbers] = np.arange(len(numbers)) * total_bins
    sums = np.zeros((2, len(numbers) * total_bins), complex)
    for block in blocks:
        offsets = node_offsets.take(block.nodes(tree))
        active_rows = (
            slice(None) if offsets.min(initial=0) == 0 else np.flatnonzero(offsets >= 0)
        )
        offsets = offsets[active_rows]
        moments = [pair[active_rows] for pair in block.moments()]
        for start, bins in zip(starts, block.bins):
            indices = offsets + bins[active_rows]
            for totals, pair in zip(sums, moments):
                np.add.at(totals[start:], indices, pair)
    for node_id, histogram in zip(numbers, np.split(sums, len(numbers), axis=1)):
        nonempty_bins = np.flatnonzero(histogram[0].imag != 0)
        if len(nonempty_bins):
            yield node_id, (
                task,
                nonempty_bins.astype(np.min_scalar_type(total_bins)),
                histogram[:, nonempty_bins],
            )


def _variance(moments: np.ndarray) -> np.ndarray:
    weight, _, total, sum_squares = moments
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(
            weight == 0, 0.0, (sum_squares - total * total / weight) / weight
        )


def _find_best_splits(nodes: Iterable[tuple], **options) -> Iterator[tuple[int, tuple]]:
    reduce_gc_overhead()
    return (_find_best_split(node, **options) for node in nodes)


def _find_best_split(
    node: tuple, moments: dict, starts: np.ndarray, min_leaf_rows: int
) -> tuple[int, tuple]:
    """Return the best split, keyed by node ID, as (node moments, gain, feature, last left bin, child moments)."""
    (node_id, partial_histograms), sums = node, np.zeros((2, starts[-1]), complex)
    for _, bins, histogram in sorted(partial_histograms, key=itemgetter(0)):
        sums[:, bins] += histogram
    nonempty_bins = np.flatnonzero(sums[0].imag != 0)
    bin_moments = np.array(
        [
            component[nonempty_bins]
            for pair in sums
            for component in (pair.real, pair.imag)
        ]
    )
    cumsums = [
        stats.cumsum(axis=1)
        for stats in np.split(
            bin_moments, nonempty_bins.searchsorted(starts[1:-1]), axis=1
        )
    ]
    left = np.hstack(cumsums)
    right = np.hstack([cumsum[:, -1:] - cumsum for cumsum in cumsums])
    node_moments = cumsums[0][:, -1] if moments[node_id] is None else moments[node_id]
    weight = left[0] + right[0]

    gains = (
        _variance(node_moments)
        - left[0] / weight * _variance(left)
        - right[0] / weight * _variance(right)
    )
    gains[np.minimum(left[1], right[1]) < min_leaf_rows] = -np.inf
    best = gains.argmax()
    feature = int(starts.searchsorted(nonempty_bins[best], "right")) - 1
    return node_id, (
        node_moments,
        float(gains[best]),
        feature,
        nonempty_bins[best] - starts[feature],
        (left[:, best], right[:, best]),
    )
