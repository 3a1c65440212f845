"""A random forest trained with Spark ML and evaluated on arrays inside Arrow functions.

Scoring candidates in the task that generated them avoids an explode, a group-by and a join.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tablelens.plans.staging import scratch_path

_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class Forest:
    """A random forest stored as flat node arrays. Both ``children`` of a leaf point to the leaf."""

    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    positive_shares: np.ndarray
    depth: int

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Return each feature row's positive-class probability, averaged over all trees."""
        nodes = np.tile(self.roots, (len(rows), 1))
        for _ in range(self.depth):
            go_right = (
                np.take_along_axis(rows, self.features[nodes], axis=1)
                > self.thresholds[nodes]
            )
            nodes = self.children[go_right.astype(np.intp), nodes]
        return self.positive_shares[nodes].mean(axis=1)


def train_forest(examples: DataFrame, n_trees: int, depth: int) -> Forest:
    """Train a random forest on the ``features`` (double array) and ``label`` (boolean) columns."""
    vectors = examples.select(
        array_to_vector(col("features")).alias("features"),
        col("label").cast("double").alias("label", metadata=_BINARY_LABEL_METADATA),
    )
    model = RandomForestClassifier(numTrees=n_trees, maxDepth=depth, seed=0).fit(
        vectors
    )
    # Saving the model is the only public way to get the tree nodes from Spark.
    path = scratch_path(examples.sparkSession, "forest")
    model.save(path)
    saved_nodes = examples.sparkSession.read.parquet(f"{path}/data").select(
        "treeID", "nodeData.*"
    )
    nodes = saved_nodes.selectExpr(
        "treeID AS tree",
        "id",
        "greatest(split.featureIndex, 0)",
        "coalesce(get(split.leftCategoriesOrThreshold, 0), 0)",
        "leftChild",
        "rightChild",
        "impurityStats[1] / greatest(impurityStats[0] + impurityStats[1], 1)",
    )
    sorted_nodes = nodes.toArrow().sort_by([("tree", "ascending"), ("id", "ascending")])
    _, ids, features, thresholds, left, right, probs = (
        c.to_numpy() for c in sorted_nodes.columns
    )
    indices = np.arange(len(ids))
    children = np.where(left < 0, indices, np.stack([left, right]) + indices - ids)
    return Forest(indices[ids == 0], features, thresholds, children, probs, depth)
