"""Tree ensembles: bringing a model to the driver and scoring rows with it.

A model's node table is bounded by n_trees x 2^(max_depth + 1) rows, not by
the data, so it is collected once and sent with the tasks, which traverse it
with NumPy over Arrow batches.  Scoring is narrow.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.session import ship_library_with_tasks


@dataclass
class Node:
    feature: str | None
    threshold: float | None
    left: int | None
    right: int | None
    missing: int | None
    leaf: float | None
    cover: float


@dataclass
class Ensemble:
    model_id: int
    base_score: float
    trees: list[dict[int, Node]] = field(default_factory=list)


def collect_ensembles(models: DataFrame, nodes: DataFrame) -> list[Ensemble]:
    """Bring the models' trees to the driver; their size depends on the training parameters, not on the data."""
    bases = {r["model_id"]: r["base_score"] for r in models.select("model_id", "base_score").collect()}
    trees: dict[int, dict[int, dict[int, Node]]] = {m: {} for m in bases}
    for r in nodes.filter(F.col("model_id").isin(list(bases))).collect():
        per = trees[r["model_id"]].setdefault(r["tree_id"], {})
        per[r["node_id"]] = Node(r["feature"], r["threshold"], r["left_child"], r["right_child"],
                                 r["missing_child"], r["leaf_value"], r["cover"])
    return [Ensemble(m, float(bases[m]), [sanitise(trees[m][t]) for t in sorted(trees[m])])
            for m in sorted(bases)]


def sanitise(tree: dict[int, Node]) -> dict[int, Node]:
    """Give incomplete node rows one meaning everywhere they are used.

    A node without a feature is a leaf, and a NULL leaf value counts 0.  A
    split with a NULL threshold sends every non-NULL value right (nothing is
    below an unknown threshold).  A NULL or unknown child ends the path in a
    zero leaf of zero cover.
    """
    dead = max(tree) + 1 if tree else 0
    out: dict[int, Node] = {}
    used_dead = False
    for nid, n in tree.items():
        if n.feature is None:
            out[nid] = Node(None, None, None, None, None, float(n.leaf) if n.leaf is not None else 0.0, n.cover)
            continue
        kids = []
        for c in (n.left, n.right, n.missing):
            if c is None or c not in tree:
                kids.append(dead)
                used_dead = True
            else:
                kids.append(c)
        thr = float(n.threshold) if n.threshold is not None else float("-inf")
        out[nid] = Node(n.feature, thr, kids[0], kids[1], kids[2], None, n.cover)
    if used_dead or 0 not in out:
        out[dead] = Node(None, None, None, None, None, 0.0, 0.0)
        if 0 not in out:
            out[0] = out[dead]
    return out


@dataclass
class TreeArrays:
    """An ensemble as padded NumPy arrays (trees x nodes) for vectorised traversal."""
    model_id: int
    base_score: float
    feature: np.ndarray      # feature index, -1 on a leaf
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    missing: np.ndarray
    leaf: np.ndarray
    depth: int


def to_arrays(ensemble: Ensemble, feature_names: list[str]) -> TreeArrays:
    index = {f: i for i, f in enumerate(feature_names)}
    width = max(max(t) for t in ensemble.trees) + 1 if ensemble.trees else 1
    n = len(ensemble.trees)
    feat = np.full((n, width), -1, dtype=np.int32)
    thr = np.zeros((n, width))
    left = np.zeros((n, width), dtype=np.int32)
    right = np.zeros((n, width), dtype=np.int32)
    miss = np.zeros((n, width), dtype=np.int32)
    leaf = np.zeros((n, width))
    depth = 0
    for t, tree in enumerate(ensemble.trees):
        for nid, node in tree.items():
            if node.feature is None:
                leaf[t, nid] = node.leaf
                left[t, nid] = right[t, nid] = miss[t, nid] = nid
            else:
                feat[t, nid] = index[node.feature]
                thr[t, nid] = node.threshold
                left[t, nid], right[t, nid], miss[t, nid] = node.left, node.right, node.missing
        depth = max(depth, _depth(tree, 0))
    return TreeArrays(ensemble.model_id, ensemble.base_score, feat, thr, left, right, miss, leaf, depth)


def _depth(tree: dict[int, Node], nid: int) -> int:
    node = tree[nid]
    if node.feature is None:
        return 0
    return 1 + max(_depth(tree, node.left), _depth(tree, node.right), _depth(tree, node.missing))


def leaves_reached(arr: TreeArrays, x: np.ndarray) -> np.ndarray:
    """Leaf node id per (row, tree); ``x`` is rows x features with NaN for NULL."""
    rows, n_trees = x.shape[0], arr.feature.shape[0]
    node = np.zeros((rows, n_trees), dtype=np.int32)
    t_idx = np.broadcast_to(np.arange(n_trees), (rows, n_trees))
    r_idx = np.broadcast_to(np.arange(rows)[:, None], (rows, n_trees))
    for _ in range(arr.depth):
        f = arr.feature[t_idx, node]
        v = x[r_idx, np.maximum(f, 0)]
        with np.errstate(invalid="ignore"):
            below = v < arr.threshold[t_idx, node]
        nxt = np.where(np.isnan(v), arr.missing[t_idx, node],
                       np.where(below, arr.left[t_idx, node], arr.right[t_idx, node]))
        node = np.where(f < 0, node, nxt)
    return node


def margins(arr: TreeArrays, x: np.ndarray) -> np.ndarray:
    node = leaves_reached(arr, x)
    n_trees = arr.feature.shape[0]
    return arr.base_score + arr.leaf[np.arange(n_trees)[None, :], node].sum(axis=1)


def _feature_matrix(pdf: pd.DataFrame, feature_names: list[str]) -> np.ndarray:
    return pdf[feature_names].astype("float64").to_numpy(na_value=np.nan)


def score(features: DataFrame, ensembles: list[Ensemble], keep: list[str] | None = None,
          feature_names: list[str] | None = None) -> DataFrame:
    """One row per (model, input row): ``model_id, keep..., margin, hazard_ratio``.

    Trees are traversed level by level with NumPy over Arrow batches; their
    arrays are bounded by the model size.  The input is read once, without a
    shuffle, for all models.
    """
    from riskloom.schema import FEATURES
    keep = ["applicant_id"] if keep is None else keep
    feature_names = feature_names or FEATURES
    arrays = [to_arrays(e, feature_names) for e in ensembles]
    out_schema = T.StructType([T.StructField("model_id", T.LongType()), *[features.schema[c] for c in keep],
                               T.StructField("margin", T.DoubleType())])

    def run(batches):
        for pdf in batches:
            x = _feature_matrix(pdf, feature_names)
            for arr in arrays:
                out = pdf[keep].copy()
                out.insert(0, "model_id", arr.model_id)
                out["margin"] = margins(arr, x)
                yield out

    ship_library_with_tasks()
    scored = features.select(*dict.fromkeys([*keep, *feature_names])).mapInPandas(run, out_schema)
    # Rounded to 10 decimals so that equal leaf sums tie whatever the summation order.
    margin = F.round("margin", MARGIN_DECIMALS)
    return scored.select("model_id", *keep, margin.alias("margin"), F.exp(margin).alias("hazard_ratio"))


MARGIN_DECIMALS = 10


def predict_rows(ensemble: Ensemble, rows: list[dict]) -> list[float]:
    """Plain-Python margins for a few rows, for checking the scores."""
    out = []
    for row in rows:
        m = ensemble.base_score
        for tree in ensemble.trees:
            node = tree[0]
            while node.feature is not None:
                v = row.get(node.feature)
                if v is None:
                    nxt = node.missing
                elif v < node.threshold:
                    nxt = node.left
                else:
                    nxt = node.right
                node = tree[nxt]
            m += node.leaf
        out.append(m)
    return out
