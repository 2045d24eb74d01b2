"""Frozen trees: scoring, Shapley values, the model store and training."""

from __future__ import annotations

import itertools
import math
import os
import tempfile

import numpy as np
import pytest

from riskloom.operators import  trees
from riskloom.operators.trees import Ensemble, Node
from riskloom.plans.context import LoanData
from riskloom.plans.prepare import survival_feature_table
from riskloom.sources import models
from tests.conftest import data_dir

# A frozen one-tree model over two features, made up for the test.
TREE = {0: Node("a", 1.5, 1, 2, 2, None, 100.0), 1: Node("b", 0.8, 3, 4, 3, None, 80.0),
        2: Node(None, None, None, None, None, 1.0, 20.0), 3: Node(None, None, None, None, None, -0.4, 60.0),
        4: Node(None, None, None, None, None, 0.2, 20.0)}
ROWS = [(1.0, 0.5, -0.4, -0.265, -0.135), (1.0, 0.8, 0.2, -0.205, 0.405),
        (None, 0.5, 1.0, 1.06, -0.06), (3.0, 0.9, 1.0, 0.82, 0.18)]


def _tree_value(tree, row, subset):
    """v(S) by direct recursion: splits on S follow the row, others average by cover."""
    def walk(nid):
        n = tree[nid]
        if n.feature is None:
            return n.leaf
        if n.feature in subset:
            v = row[n.feature]
            nxt = n.missing if v is None else (n.left if v < n.threshold else n.right)
            return walk(nxt)
        return sum(tree[c].cover / n.cover * walk(c) for c in (n.left, n.right))
    return walk(0)


def test_scores_match_walking_each_tree(spark):
    data = LoanData(spark, data_dir("sf0.001"))
    feats = data.features.limit(300)
    rows = feats.collect()
    got = {(r["model_id"], r["applicant_id"]): r["margin"] for r in trees.score(feats, data.ensembles).collect()}
    for e in data.ensembles:
        for r, m in zip(rows, trees.predict_rows(e, [r.asDict() for r in rows])):
            assert got[(e.model_id, r["applicant_id"])] == pytest.approx(m, abs=1e-9)


def test_model_store_round_trip_scores(spark):
    folder = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="riskloom-store-")
    models.save_models(models.read_models(spark, folder), models.read_nodes(spark, folder), root)
    params, nodes = models.load_models(spark, root)
    assert sum(n.startswith("model_id=") for n in os.listdir(os.path.join(root, "nodes"))) == 3
    src = models.read_nodes(spark, folder)
    assert nodes.exceptAll(src).count() == 0 and src.exceptAll(nodes).count() == 0
    data = LoanData(spark, folder)
    loaded = trees.collect_ensembles(params, nodes)
    a = trees.score(data.features, data.ensembles).select("model_id", "applicant_id", "margin")
    b = trees.score(data.features, loaded).select("model_id", "applicant_id", "margin")
    assert a.exceptAll(b).count() == 0
