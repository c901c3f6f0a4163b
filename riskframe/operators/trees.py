"""Tree ensembles as plain node arrays: scoring as a JVM expression, persistence, MLlib import.

A model is a list of binary trees over named features (go left when
x <= threshold) whose leaf values add up to a margin, times ``scale`` plus
``base``. Scoring compiles to one nested CASE expression per tree, so it
runs inside whole-stage codegen with no Python; the node arrays also feed
the Shapley explainers.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.columns import col


@dataclass
class Tree:
    feature: list          # feature index per node, -1 for a leaf
    threshold: list
    left: list
    right: list
    value: list            # leaf value (margin units)
    cover: list            # training rows reaching the node


@dataclass
class TreeEnsemble:
    features: list
    trees: list = field(default_factory=list)
    base: float = 0.0
    scale: float = 1.0

    # -------------------------------------------------------------- scoring
    def _tree_expr(self, t: Tree, node: int = 0) -> Column:
        if t.feature[node] < 0:
            return F.lit(float(t.value[node]))
        x = col(self.features[t.feature[node]]).cast("double")
        return F.when(x <= F.lit(float(t.threshold[node])), self._tree_expr(t, t.left[node])) \
                .otherwise(self._tree_expr(t, t.right[node]))

    def margin_expr(self) -> Column:
        """Margin (log-odds for boosted trees) as a Spark expression over the feature columns."""
        total = F.lit(0.0)
        for t in self.trees:
            total = total + self._tree_expr(t)
        return F.lit(float(self.base)) + F.lit(float(self.scale)) * total

    def probability_expr(self) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.margin_expr()))

    def margin_numpy(self, X: np.ndarray) -> np.ndarray:
        """Margins of a batch of rows (rows x features)."""
        out = np.zeros(len(X))
        for t in self.trees:
            out += np.asarray(t.value, dtype=float)[leaves_of(t, X)]
        return self.base + self.scale * out

    # -------------------------------------------------------------- persistence
    def to_json(self) -> str:
        return json.dumps({"features": self.features, "base": self.base, "scale": self.scale,
                           "trees": [asdict(t) for t in self.trees]})

    @classmethod
    def from_json(cls, text: str) -> "TreeEnsemble":
        d = json.loads(text)
        return cls(d["features"], [Tree(**t) for t in d["trees"]], d["base"], d["scale"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model with its ordered input columns as one JSON document under ``path``."""
        spark.createDataFrame([(self.to_json(),)], "value string").coalesce(1).write.mode("errorifexists").text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeEnsemble":
        return cls.from_json(spark.read.text(path).first()["value"])

    # -------------------------------------------------------------- MLlib import
    @classmethod
    def from_mllib(cls, spark: SparkSession, path: str, features: list[str], kind: str = "gbt") -> "TreeEnsemble":
        """Import an MLlib GBT or random forest classifier saved at ``path`` by reading its node data.

        GBT: margin = 2 * sum(weight * leaf) in log-odds. Forest: the mean of
        the leaves' class-1 probability.
        """
        data = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
        # Spark versions name these columns differently; their order is the same.
        named = spark.read.parquet(f"{path}/treesMetadata").toDF("tree", "metadata", "weight")
        weights = {r["tree"]: r["weight"] for r in named.collect()} if kind == "gbt" else {}
        by_tree: dict = {}
        for r in data:
            by_tree.setdefault(r["treeID"], []).append(r)
        trees = []
        for tid in sorted(by_tree):
            nodes = sorted(by_tree[tid], key=lambda r: r["id"])
            ids = {r["id"]: i for i, r in enumerate(nodes)}
            w = weights.get(tid, 1.0)
            feat, thr, left, right, val, cover = [], [], [], [], [], []
            for r in nodes:
                leaf = r["leftChild"] < 0
                feat.append(-1 if leaf else int(r["split"]["featureIndex"]))
                thr.append(0.0 if leaf else float(r["split"]["leftCategoriesOrThreshold"][0]))
                left.append(-1 if leaf else ids[r["leftChild"]])
                right.append(-1 if leaf else ids[r["rightChild"]])
                if kind == "gbt":
                    val.append(float(r["prediction"]) * w)
                else:
                    stats = list(r["impurityStats"])
                    tot = sum(stats)
                    val.append(stats[1] / tot if tot > 0 and len(stats) > 1 else 0.0)
                cover.append(float(r["rawCount"]))
            trees.append(Tree(feat, thr, left, right, val, cover))
        if kind == "gbt":
            return cls(list(features), trees, 0.0, 2.0)
        return cls(list(features), trees, 0.0, 1.0 / max(1, len(trees)))

    def with_covers(self, rows: DataFrame, values: str | None = None) -> "TreeEnsemble":
        """The same model with each node's cover counted over ``rows``.

        Boosting counts only the rows it sampled for a tree; explanations weigh
        branches by all training rows.
        """
        def count(batches):
            totals = [np.zeros(len(t.feature), np.int64) for t in self.trees]
            for pdf in batches:
                X = as_matrix(pdf["values"], self)
                for t, total in zip(self.trees, totals):
                    total += np.bincount(leaves_of(t, X), minlength=len(total))
            for tree, total in enumerate(totals):
                seen = np.nonzero(total)[0]
                yield pd.DataFrame({"tree": tree, "node": seen, "n": total[seen]})

        reached = feature_arrays(rows, self, values).mapInPandas(count, "tree int, node int, n long")
        found = {(r["tree"], r["node"]): r["n"] for r in
                 reached.groupBy("tree", "node").agg(F.sum("n").alias("n")).collect()}

        def covered(number: int, t: Tree) -> Tree:
            cover = [0.0] * len(t.feature)

            def fill(node: int) -> float:
                cover[node] = float(found.get((number, node), 0)) if t.feature[node] < 0 \
                    else fill(t.left[node]) + fill(t.right[node])
                return cover[node]

            fill(0)
            return replace(t, cover=cover)

        return replace(self, trees=[covered(number, t) for number, t in enumerate(self.trees)])


def leaves_of(tree: Tree, X: np.ndarray) -> np.ndarray:
    """The leaf that each row of ``X`` ends in, routing all rows level by level."""
    feat, thr = np.asarray(tree.feature), np.asarray(tree.threshold, dtype=float)
    left, right = np.asarray(tree.left), np.asarray(tree.right)
    node = np.zeros(len(X), dtype=int)
    while len(rows := np.nonzero(feat[node] >= 0)[0]):
        at = node[rows]
        node[rows] = np.where(X[rows, feat[at]] <= thr[at], left[at], right[at])
    return node


def feature_arrays(df: DataFrame, model: TreeEnsemble, values: str | None = None, *keep: str) -> DataFrame:
    """(keep, values): the model's inputs as one array column, taken from ``values`` if that is given."""
    inputs = F.col(values) if values else F.array(*(col(f).cast("double") for f in model.features))
    return df.select(*(col(k) for k in keep), inputs.alias("values"))


def as_matrix(values: pd.Series, model: TreeEnsemble) -> np.ndarray:
    return np.array(values.tolist(), dtype=float).reshape(len(values), len(model.features))
