"""Exact near-copy links among texts whose signatures share a band.

Signatures only propose: texts that share a band key, directly or through
others, form a candidate cluster.  Inside a cluster every pair is compared on
full shingle sets, so the links depend on no sampled coordinate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import connected_components
from riskloom.llm.shingles import band_keys, mix, shingle_sets, totals
from riskloom.session import join_checked, ship_library_with_tasks

BLOCK = 1000
COLUMNS = 4096
PERCENT = 80


def linked_components(docs: DataFrame, signed: DataFrame, k: int) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``signed``.

    ``docs`` has ``doc_id`` and ``text``; ``signed`` has ``doc_id``,
    ``n_shingles``, ``set_hash`` and ``bands``, an array of band keys.  Texts
    with equal sets are one class, found by grouping; only its smallest
    doc_id is compared further.  Texts without shingles are linked with
    nothing.  ``component_id`` is the smallest doc_id reachable over links
    with a Jaccard similarity of 0.8 or more.
    """
    signed = signed.checkpoint()
    classes = signed.where("n_shingles > 0").groupBy("set_hash", "n_shingles").agg(
        F.min("doc_id").alias("head"), F.min_by("bands", "doc_id").alias("bands")).checkpoint()
    clusters = connected_components(_shared_bands(classes))
    texts = join_checked(docs.select(F.col("doc_id").alias("id"), "text"), _dealt(clusters).checkpoint(), "id")
    links = _compare(texts, k)
    merged = connected_components(links).withColumnRenamed("id", "head")
    roots = classes.select("set_hash", "n_shingles", "head").join(merged, "head", "left") \
        .select("set_hash", "n_shingles", F.coalesce("component", "head").alias("root"))
    return signed.join(roots, ["set_hash", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))


def _shared_bands(classes: DataFrame) -> DataFrame:
    """Links from each class to the smallest one that shares a band key with it."""
    keys = classes.select(F.col("head").alias("a"), F.posexplode("bands").alias("band", "key"))
    hubs = keys.groupBy("band", "key").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1")
    return keys.join(hubs, ["band", "key"]).where("a <> b").select("a", "b")


def _dealt(clusters: DataFrame) -> DataFrame:
    """Deal clusters to tasks: ``(id, cluster, task, part)``.

    Small clusters share a task.  A cluster of more than BLOCK texts is cut
    into parts, and every two parts meet in a task of their own, so no task
    holds more than two parts whatever the cluster's size.
    """
    sizes = clusters.groupBy("component").agg(F.count("*").alias("size"))
    parts = F.ceil(F.col("size") / BLOCK).cast("int")
    joined = clusters.join(sizes, "component").withColumn("parts", parts) \
        .withColumn("part", F.expr("cast(pmod(xxhash64(id), parts) as int)"))
    # A cluster hashes to one of about total / BLOCK shared tasks.
    tasks = sizes.where(parts == 1).agg(F.greatest(F.lit(1), F.ceil(F.sum("size") / BLOCK * 2)).alias("tasks"))
    shared = joined.where("parts = 1").join(F.broadcast(tasks)).select(
        "id", F.col("component").alias("cluster"),
        F.concat(F.lit("s"), F.expr("pmod(xxhash64(component), tasks)").cast("string")).alias("task"))
    met = F.expr("transform(filter(sequence(0, parts - 1), x -> x <> part), x -> "
                 "concat_ws('-', component, least(x, part), greatest(x, part)))")
    cut = joined.where("parts > 1").select("id", F.col("component").alias("cluster"), F.explode(met).alias("task"))
    return shared.union(cut)


def _compare(texts: DataFrame, k: int) -> DataFrame:
    ship_library_with_tasks()

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["cluster", "id"], kind="stable")
        found = []
        for _, cluster in rows.groupby("cluster", sort=False):
            ids = cluster["id"].to_numpy()
            root = block_roots(pa.array(cluster["text"], pa.large_string()), k)
            found.append(pd.DataFrame({"a": ids, "b": ids[root]}))
        out = pd.concat(found)
        return out[out["a"] != out["b"]]

    return texts.groupBy("task").applyInPandas(compare, "a long, b long")


def block_roots(texts: pa.Array, k: int) -> np.ndarray:
    """For each text the position of the first one that it reaches over exact links within the block."""
    sets = list(shingle_sets(texts, k))
    hashes = np.concatenate([s.hashes for s in sets])
    sizes = np.concatenate([np.diff(s.starts) for s in sets])
    linked = 100 * (shared := shared_counts(hashes, sizes)) >= PERCENT * (sizes[:, None] + sizes[None, :] - shared)
    linked &= (sizes > 0)[:, None] & (sizes > 0)[None, :]
    root = np.arange(len(sizes))
    while True:
        reach = np.where(linked, root[None, :], len(root)).min(axis=1, initial=len(root))
        new = np.minimum(root, reach)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def shared_counts(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many shingles each two texts share, by multiplying their membership matrix with itself in strips."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(hashes, kind="stable")
    hashes, owner = hashes[order], owner[order]
    column = np.cumsum(np.concatenate([[True], hashes[1:] != hashes[:-1]])[:len(hashes)]) - 1
    common = np.bincount(column)[column] > 1 if len(column) else np.zeros(0, bool)
    column, owner = column[common], owner[common]
    shared = np.zeros((len(sizes), len(sizes)), dtype=np.float32)
    np.fill_diagonal(shared, sizes)
    column = np.unique(column, return_inverse=True)[1]
    strips = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else -1) + COLUMNS + 1, COLUMNS))
    own = np.zeros(len(sizes), dtype=np.float32)
    for begin, end in zip(strips[:-1], strips[1:]):
        if end > begin:
            low = column[begin]
            member = np.zeros((len(sizes), column[end - 1] - low + 1), dtype=np.float32)
            member[owner[begin:end], column[begin:end] - low] = 1
            shared += member @ member.T
            own += member.sum(axis=1)
    shared[np.diag_indices(len(sizes))] -= own
    return shared.astype(np.int64)


def signature_rows(batch: pa.RecordBatch, k: int, sign, rows: int) -> Iterator[pa.RecordBatch]:
    """Signature columns of a batch of ``doc_id`` and ``text``; ``sign`` turns shingle sets into a matrix."""
    ids = batch.column("doc_id")
    for sets in shingle_sets(batch.column("text"), k):
        keys = band_keys(sign(sets), rows)
        yield pa.record_batch({
            "doc_id": ids.slice(sets.first, sets.last - sets.first),
            "n_shingles": pa.array(np.diff(sets.starts).astype(np.int64)),
            "set_hash": pa.array(totals(mix(sets.hashes), sets.starts).view(np.int64)),
            "bands": pa.ListArray.from_arrays(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32),
                                              pa.array(keys.ravel())),
        })
