"""Tree-ensemble models stored as a node table, and scoring with them.

A model is one row per node: ``class_idx, class_name, tree_id, node_id``
(0 is a tree's root), and for splits ``feature_idx, threshold, left,
right`` (rows go left when the value is at most the threshold), for leaves
``value`` (raw margin); ``cover`` counts training rows reaching the node.
A class's margin is the sum over its trees of the leaf reached; the class
probabilities are the softmax of the margins.

Damaged tables are scored without failing: a leaf without a value counts
0; a split whose feature or threshold is missing sends rows right (an
unknown comparison is not "at most"); a missing child, or a path that loops
back, makes the tree count 0 for that row.

Small ensembles compile to nested ``CASE`` expressions, so scoring stays inside
whole-stage code generation with no Python; larger ones score in ``mapInPandas``
from a broadcast copy of the node arrays.  The driver reads at most ``MAX_NODES``
nodes at a time: a model with more is a ``GroupedEnsemble``, whose trees are read,
broadcast and applied group by group, with the sums so far written in between.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T

from flowtriage.session import run_folder

# Most nodes read onto the driver and broadcast at once (about 40 bytes a node).
MAX_NODES = 2_000_000
# Largest ensemble compiled into column expressions.
EXPRESSION_NODE_LIMIT = 4_096

NODE_COLUMNS = ["class_idx", "class_name", "tree_id", "node_id", "feature_idx", "threshold",
                "left", "right", "cover", "value"]


@dataclass
class TreeEnsemble:
    """A multiclass tree ensemble with its feature order and class names."""

    model_version: str
    feature_names: list[str]
    class_names: list[str]
    nodes: pd.DataFrame = field(repr=False)
    # How margins become probabilities: 'softmax' for boosted log-odds,
    # 'identity' when the margins already are class probabilities (forests).
    link: str = "softmax"

    @classmethod
    def from_nodes(cls, version: str, feature_names: list[str], nodes: pd.DataFrame,
                   link: str = "softmax") -> "TreeEnsemble":
        nodes = nodes.sort_values(["class_idx", "tree_id", "node_id"]).reset_index(drop=True)
        classes = nodes.drop_duplicates("class_idx").sort_values("class_idx")
        class_names = [None] * (int(classes["class_idx"].max()) + 1)
        for idx, name in zip(classes["class_idx"], classes["class_name"]):
            class_names[int(idx)] = name
        return cls(version, list(feature_names), class_names, nodes, link)

    @property
    def n_classes(self) -> int:
        return len(self.class_names)

    def groups(self) -> "Iterator[TreeEnsemble]":
        """This model as the only group of its trees."""
        yield self

    def trees(self) -> dict[int, dict[int, dict]]:
        """``tree_id -> node_id -> node record``."""
        out: dict[int, dict[int, dict]] = {}
        for rec in self.nodes.to_dict("records"):
            out.setdefault(int(rec["tree_id"]), {})[int(rec["node_id"])] = rec
        return out

    def tree_class(self) -> dict[int, int]:
        first = self.nodes.drop_duplicates("tree_id")
        return {int(t): int(c) for t, c in zip(first["tree_id"], first["class_idx"])}

    # -- scoring as one SQL expression -----------------------------------

    def _tree_sql(self, tree: dict[int, dict], node_id, cols: list[str],
                  seen: frozenset = frozenset()) -> str:
        if _missing(node_id) or int(node_id) not in tree or int(node_id) in seen:
            return "0.0D"
        rec = tree[int(node_id)]
        if _is_leaf(rec):
            return _double_sql(0.0 if _missing(rec["value"]) else float(rec["value"]))
        f = int(rec["feature_idx"])
        value = cols[f] if 0 <= f < len(cols) else "CAST(NULL AS DOUBLE)"
        thr = "CAST(NULL AS DOUBLE)" if _missing(rec["threshold"]) else _double_sql(float(rec["threshold"]))
        inner = seen | {int(node_id)}
        return (f"CASE WHEN {value} <= {thr} THEN {self._tree_sql(tree, rec['left'], cols, inner)} "
                f"ELSE {self._tree_sql(tree, rec['right'], cols, inner)} END")

    def margins_sql(self, cols: list[str]) -> str:
        """SQL text of the margin array; ``cols`` are double-valued SQL terms
        in feature order.  Built as text so a large ensemble becomes one
        expression in one call rather than thousands of column objects."""
        per_class: list[list[str]] = [[] for _ in range(self.n_classes)]
        owner = self.tree_class()
        for tree_id, tree in self.trees().items():
            per_class[owner[tree_id]].append(self._tree_sql(tree, 0, cols))
        sums = [" + ".join(f"({e})" for e in exprs) if exprs else "0.0D" for exprs in per_class]
        return "array(" + ", ".join(sums) + ")"

    # -- arrays for vectorised scoring and explanation ---------------------

    def arrays(self) -> dict:
        """Flat node arrays (global node index per (tree, node)) for numpy."""
        nodes = self.nodes
        key = {(int(t), int(n)): i for i, (t, n) in enumerate(zip(nodes["tree_id"], nodes["node_id"]))}
        leaf = nodes["feature_idx"].isna().to_numpy()
        feat = np.where(leaf, -1, nodes["feature_idx"].fillna(-1)).astype(np.int64)
        n_feat = len(self.feature_names)
        feat = np.where((feat >= n_feat), n_feat, feat)
        left = np.array([key.get((int(t), int(c)), -1) if not lf else -1
                         for t, c, lf in zip(nodes["tree_id"], nodes["left"].fillna(-1), leaf)])
        right = np.array([key.get((int(t), int(c)), -1) if not lf else -1
                          for t, c, lf in zip(nodes["tree_id"], nodes["right"].fillna(-1), leaf)])
        roots = {int(t): key[(int(t), 0)] for t in nodes["tree_id"].unique() if (int(t), 0) in key}
        owner = self.tree_class()
        return {
            "feat": feat, "thr": nodes["threshold"].fillna(np.nan).to_numpy(np.float64),
            "left": left.astype(np.int64), "right": right.astype(np.int64),
            "value": nodes["value"].fillna(0.0).to_numpy(np.float64),
            "cover": nodes["cover"].to_numpy(np.float64),
            "roots": np.array(list(roots.values()), dtype=np.int64),
            "root_class": np.array([owner[t] for t in roots], dtype=np.int64),
            "n_classes": self.n_classes,
        }


@dataclass
class GroupedEnsemble:
    """A model of any size: trees in groups, each small enough to broadcast.

    ``node_table`` holds the nodes with the number of their ``group``.
    """

    model_version: str
    feature_names: list[str]
    class_names: list[str]
    node_table: DataFrame = field(repr=False)
    n_groups: int
    link: str = "softmax"

    @property
    def n_classes(self) -> int:
        return len(self.class_names)

    def groups(self) -> Iterator[TreeEnsemble]:
        """The groups one after another, each read when its turn comes."""
        for number in range(self.n_groups):
            rows = self.node_table.where(F.col("group") == number).select(*NODE_COLUMNS).collect()
            nodes = pd.DataFrame([tuple(r) for r in rows], columns=NODE_COLUMNS)
            yield TreeEnsemble(self.model_version, self.feature_names, self.class_names, nodes.sort_values(
                ["class_idx", "tree_id", "node_id"]).reset_index(drop=True), self.link)


def load_ensemble(tree_nodes: DataFrame, model_features: DataFrame, version: str = "1.0.0",
                  max_nodes: int = MAX_NODES, link: str = "softmax") -> TreeEnsemble | GroupedEnsemble:
    """One model version from the node and feature tables.

    Trees are packed in order of their ids until a group would hold more than ``max_nodes``
    nodes; a single larger tree forms a group of its own.
    """
    nodes = tree_nodes.where(F.col("model_version") == F.lit(version)).select(*NODE_COLUMNS)
    names = [r.feature_name for r in model_features.where(F.col("model_version") == F.lit(version))
             .dropDuplicates(["position"]).orderBy("position").collect()]
    rows = nodes.limit(max_nodes + 1).collect()
    if not rows:
        raise ValueError(f"model version {version} has no nodes")
    if len(rows) <= max_nodes:
        table = pd.DataFrame([tuple(r) for r in rows], columns=NODE_COLUMNS)
        return TreeEnsemble.from_nodes(version, names, table.drop_duplicates(["tree_id", "node_id"]), link)
    del rows
    nodes = nodes.dropDuplicates(["tree_id", "node_id"])
    spark = tree_nodes.sparkSession
    group, used, sizes = 0, 0, []
    for tree_id, size in nodes.groupBy("tree_id").count().orderBy("tree_id").collect():
        if used and used + size > max_nodes:
            group, used = group + 1, 0
        used += size
        sizes.append((tree_id, group))
    path = run_folder(spark, "model-groups")
    groups = spark.createDataFrame(sizes, f"tree_id {nodes.schema['tree_id'].dataType.simpleString()}, group int")
    nodes.join(F.broadcast(groups), "tree_id").write.partitionBy("group").parquet(path)
    classes = {int(i): name for i, name in nodes.groupBy("class_idx").agg(F.min("class_name")).collect()}
    return GroupedEnsemble(version, names, [classes.get(i) for i in range(max(classes) + 1)],
                           spark.read.parquet(path), group + 1, link)


def _double_sql(x: float) -> str:
    """A SQL double literal that reads back as exactly ``x``."""
    if np.isnan(x):
        return "CAST('NaN' AS DOUBLE)"
    if np.isinf(x):
        return "CAST('Infinity' AS DOUBLE)" if x > 0 else "CAST('-Infinity' AS DOUBLE)"
    return f"({x!r}D)"


def _missing(v) -> bool:
    return v is None or (isinstance(v, float) and np.isnan(v))


def _is_leaf(rec: dict) -> bool:
    return _missing(rec.get("feature_idx"))


def numpy_margins(arr: dict, x: np.ndarray) -> np.ndarray:
    """Margins (rows x classes) by walking every tree for a batch of rows.

    Same rules as the expressions: a missing feature or threshold sends a
    row right, a missing child (or a walk longer than the node count) makes
    the tree count 0.
    """
    n = x.shape[0]
    out = np.zeros((n, arr["n_classes"]))
    rows = np.arange(n)
    padded = np.concatenate([x, np.full((n, 1), np.nan)], axis=1)
    limit = len(arr["feat"])
    for root, cls in zip(arr["roots"], arr["root_class"]):
        idx = np.full(n, root, dtype=np.int64)
        alive = np.ones(n, dtype=bool)
        for _ in range(limit + 1):
            f = arr["feat"][idx]
            split = alive & (f >= 0)
            if not split.any():
                break
            vals = padded[rows, np.where(split, f, 0)]
            go_left = vals <= arr["thr"][idx]
            nxt = np.where(go_left, arr["left"][idx], arr["right"][idx])
            alive = alive & ~(split & (nxt < 0))
            idx = np.where(split & alive, nxt, idx)
        else:
            alive = alive & (arr["feat"][idx] < 0)
        out[:, cls] += np.where(alive, arr["value"][idx], 0.0)
    return out


def _margins(model: TreeEnsemble, df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` with the array ``__margins``, one entry for each class."""
    if len(model.nodes) <= EXPRESSION_NODE_LIMIT:
        terms = ["CAST(`" + c.replace("`", "``") + "` AS DOUBLE)" for c in names]
        return df.withColumn("__margins", F.expr(model.margins_sql(terms)))
    return _score_with_numpy(model, df, names)


def sum_over_groups(model: GroupedEnsemble, df: DataFrame, apply, sums: list[str]) -> DataFrame:
    """``apply(group, df)`` for each group of trees, with the numbers or arrays ``sums`` that it adds summed up.

    Every step is written to the shared work folder, so that one group is in memory at a time and a lost
    executor costs one step at most.
    """
    spark, folder = df.sparkSession, run_folder(df.sparkSession, "tree-groups")
    for number, group in enumerate(model.groups()):
        held = {name: f"__sum_{i}" for i, name in enumerate(sums)} if number else {}
        df = apply(group, df.withColumnsRenamed(held))
        for name, old in held.items():
            is_array = isinstance(df.schema[name].dataType, T.ArrayType)
            both = F.zip_with(name, old, lambda a, b: a + b) if is_array else F.col(name) + F.col(old)
            df = df.withColumn(name, both).drop(old)
        path = os.path.join(folder, str(number))
        df.write.parquet(path)
        df = spark.read.parquet(path)
    return df


def score_columns(model: TreeEnsemble | GroupedEnsemble, df: DataFrame, feature_cols: list[str] | None = None,
                  keep_margins: bool = False) -> DataFrame:
    """Add ``__class_idx``, ``prediction`` and ``confidence`` (largest softmax
    probability); ties go to the lowest class index."""
    names = feature_cols or model.feature_names
    if isinstance(model, GroupedEnsemble):
        scored = sum_over_groups(model, df, lambda group, rows: _margins(group, rows, names), ["__margins"])
    else:
        scored = _margins(model, df, names)
    top = F.array_max(F.col("__margins"))
    if model.link == "identity":
        confidence = top
    else:
        denom = F.aggregate(F.col("__margins"), F.lit(0.0), lambda acc, m: acc + F.exp(m - top))
        confidence = F.lit(1.0) / denom
    cls_idx = (F.array_position(F.col("__margins"), top) - 1).cast("int")
    names_arr = F.array(*[F.lit(c) for c in model.class_names])
    out = scored.withColumns({
        "__class_idx": cls_idx,
        "prediction": F.element_at(names_arr, cls_idx + 1),
        "confidence": confidence,
    })
    return out if keep_margins else out.drop("__margins")


def _score_with_numpy(model: TreeEnsemble, df: DataFrame, names: list[str]) -> DataFrame:
    spark = df.sparkSession
    bc = spark.sparkContext.broadcast(model.arrays())
    in_cols = list(df.columns)
    schema = T.StructType(df.schema.fields + [T.StructField("__margins", T.ArrayType(T.DoubleType()))])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        arr = bc.value
        for pdf in batches:
            x = pdf[names].to_numpy(dtype=np.float64, na_value=np.nan)
            m = numpy_margins(arr, x)
            out = pdf[in_cols].copy()
            out["__margins"] = list(m)
            yield out

    return df.mapInPandas(run, schema)
