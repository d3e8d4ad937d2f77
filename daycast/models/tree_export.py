"""Convert boosted trees to and from MLlib models using MLlib's persistence format."""

import json
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession

from daycast.storage import new_scratch_path, write_file

_NODE_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
    leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>
>"""
_NONE = -1


class Tree(NamedTuple):
    """A complete binary tree in level order. Splits are (feature, threshold) pairs; values <= threshold go left."""

    splits: Sequence[tuple[int, float]]
    leaves: Sequence[float]


class Node(NamedTuple):
    """A decision tree node. Values <= ``threshold`` go left, and children have higher IDs than their parent."""

    value: float
    feature: int = _NONE
    threshold: float | None = None
    left: int = _NONE
    right: int = _NONE
    gain: float = 0.0
    impurity: float = 0.0
    sums: tuple[float, float, float] = (0.0, 0.0, 0.0)
    rows: int = 0

    @property
    def is_leaf(self) -> bool:
        return self.left == _NONE


def extract_trees(
    spark: SparkSession, model: GBTClassificationModel
) -> list[list[Node]]:
    """Return the nodes of each tree in ``model``. All features must be numeric."""
    path = new_scratch_path(spark, "trees")
    trees = [[] for _ in model.treeWeights]
    model.save(path)
    split_exprs = (
        "split.featureIndex",
        "get(split.leftCategoriesOrThreshold, 0)",
        "leftChild",
        "rightChild",
    )
    nodes_df = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
    for tree_id, _, *node_fields in sorted(
        nodes_df.selectExpr("treeID", "id", "prediction", *split_exprs).collect()
    ):
        trees[tree_id].append(Node(*node_fields))
    return trees


def to_mllib_classifier(
    spark: SparkSession, trees: Sequence[Tree], num_features: int, learning_rate: float
) -> GBTClassificationModel:
    """Build an MLlib classifier that can score, save and load. It has no impurities, so no feature importances."""
    nodes = [list(_traverse_preorder(tree)) for tree in trees]
    model_class = "classification.GBTClassificationModel"
    return GBTClassificationModel.load(
        _write_model(spark, model_class, nodes, num_features, learning_rate)
    )


def to_mllib_regressor(
    spark: SparkSession,
    trees: Sequence[Sequence[Node]],
    num_features: int,
    learning_rate: float,
) -> GBTRegressionModel:
    """Build an MLlib regressor that can predict, save and load like a fitted model."""

    def to_node_record(node_id: int, node: Node) -> tuple:
        split = node.feature, [] if node.is_leaf else [node.threshold], _NONE
        return (
            node_id,
            node.value,
            node.impurity,
            list(node.sums),
            node.rows,
            node.gain,
            node.left,
            node.right,
            split,
        )

    nodes = [
        [to_node_record(node_id, node) for node_id, node in enumerate(tree)]
        for tree in trees
    ]
    return GBTRegressionModel.load(
        _write_model(
            spark, "regression.GBTRegressionModel", nodes, num_features, learning_rate
        )
    )


def _write_model(
    spark: SparkSession,
    model_class: str,
    trees: Sequence[Sequence[tuple]],
    num_features: int,
    learning_rate: float,
) -> str:
    def build_metadata(class_name: str, **extra_fields: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": "joint",
        }
        return json.dumps(
            {
                **header,
                "paramMap": {},
                "defaultParamMap": {"impurity": "variance"},
                **extra_fields,
            }
        )

    path = new_scratch_path(spark, "trees")
    model_metadata = build_metadata(
        model_class, numFeatures=num_features, numTrees=len(trees)
    )
    write_file(spark, f"{path}/metadata/part-00000", model_metadata.encode())
    tree_metadata = build_metadata("regression.DecisionTreeRegressionModel")
    weights = [
        (tree_id, tree_metadata, learning_rate if tree_id else 1.0)
        for tree_id in range(len(trees))
    ]
    nodes = [(tree_id, node) for tree_id, tree in enumerate(trees) for node in tree]
    tables = {
        "treesMetadata": (weights, "treeID int, metadata string, weights double"),
        "data": (nodes, _NODE_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}")
    return path


def _traverse_preorder(
    tree: Tree, position: int = 0, node_id: int = 0
) -> Iterator[tuple]:
    """Yield the subtree at ``position`` in preorder, as MLlib expects, assigning IDs starting at ``node_id``."""
    statistics = 0.0, [0.0] * 3, 0, 0.0
    if position >= len(tree.splits):
        yield node_id, float(
            tree.leaves[position - len(tree.splits)]
        ), *statistics, _NONE, _NONE, (_NONE, [], _NONE)
        return
    feature, threshold = tree.splits[position]
    left_nodes = list(_traverse_preorder(tree, 2 * position + 1, node_id + 1))
    right_id = node_id + 1 + len(left_nodes)
    yield node_id, 0.0, *statistics, node_id + 1, right_id, (
        feature,
        [threshold],
        _NONE,
    )
    yield from left_nodes
    yield from _traverse_preorder(tree, 2 * position + 2, right_id)
