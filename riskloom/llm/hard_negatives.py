"""Hard negatives: for an anchor and each of its positives, the closest rows of other labels within a score window.

The windows of an anchor's positives overlap.  Their upper limits cut the
scores into disjoint slots, so a row belongs to one slot and is kept once,
whatever the number of windows.  Tasks keep the first rows of each slot only.
A window's answer is its own slot merged with all lower ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import ship_library_with_tasks, stored

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
LOW, HIGH = 30, 90
#: Vector components of the anchors that are sent to the tasks at once.
WAVE_VALUES = 1 << 21
#: Scores that a task holds at once.
CELLS = 1 << 22
FIRST = "slot int, anchor_id long, id long, score long"


def whole_vectors(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """``id, label, vector`` with each component x as floor(scale * x).

    Rows without an id, a label or a vector, or with a null or non-finite
    component, are left out.
    """
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale))
    return rows.where("id is not null and label is not null and vector is not null").where(finite) \
        .select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), whole.alias("vector"))


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES,
                        negatives: int = NEGATIVES, low: int = LOW, high: int = HIGH) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` has ``id`` (unique), ``label`` and ``vector``; ``is_anchor`` picks
    the anchors among them.  A score is the inner product of two vectors of
    whole numbers (see :func:`whole_vectors`); it must fit a long.  Vectors of
    different lengths count as padded with zeros.  Higher scores come first,
    ties by smaller id.  An anchor's positives are its first ``positives``
    other rows of the same label.  Each gets the first ``negatives`` rows of
    other labels with a score of ``low`` to ``high`` percent of its own.

    Anchors are dealt to waves of a fixed size, and every wave reads all rows once.
    """
    rows = stored(whole_vectors(rows))
    anchors = rows.where(is_anchor)
    values = anchors.agg(F.sum(F.size("vector") + 1)).first()[0] or 0
    waves = -(-values // WAVE_VALUES) or 1
    wave = F.pmod(F.xxhash64("id"), F.lit(waves))
    found = [_one_wave(rows, anchors.where(wave == i), positives, negatives, low, high) for i in range(waves)]
    return reduce(DataFrame.union, found)


def _one_wave(rows: DataFrame, anchors: DataFrame, positives: int, negatives: int, low: int, high: int) -> DataFrame:
    table = anchors.orderBy("id").toArrow()
    ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
    vectors = matrix(table["vector"].combine_chunks())
    # One slot without limits holds an anchor's positives.
    none = np.zeros((len(ids), 1), dtype=np.int64)
    same = _first_by_slot(rows, ids, labels, vectors, none + np.iinfo(np.int64).max, none[:, 0] + np.iinfo(np.int64).min,
                          positives, same_label=True)
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id"))
    chosen = stored(same.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
                                (place - 1).alias("slot")))
    picked = chosen.toArrow()
    limits = np.full((len(ids), positives), np.iinfo(np.int64).min)
    at = np.searchsorted(ids, picked["anchor_id"].to_numpy())
    score = picked["positive_score"].to_numpy()
    limits[at, picked["slot"].to_numpy()] = score // 100 * high + score % 100 * high // 100
    # No window starts lower than the least positive's.
    floor = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(floor, at, -(-score // 100 * low + -score % 100 * low // 100))
    slots = _first_by_slot(rows, ids, labels, vectors, limits, floor, negatives, same_label=False)
    return _windows(chosen, slots, positives, negatives, low)


def _first_by_slot(rows: DataFrame, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, limits: np.ndarray,
                   floor: np.ndarray, k: int, same_label: bool) -> DataFrame:
    """The first ``k`` rows of each anchor and slot: ``slot, anchor_id, id, score``.

    ``limits`` has each anchor's upper limits, highest first; slot i holds the
    scores up to limit i and above limit i + 1, and none below ``floor``.
    """
    ship_library_with_tasks()
    sent = rows.sparkSession.sparkContext.broadcast((ids, labels, vectors, limits, floor))

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, vectors, limits, floor = sent.value
        best = None
        for batch in batches:
            for begin in range(0, len(ids), step := max(1, CELLS // max(1, batch.num_rows))):
                some = slice(begin, begin + step)
                found = first_of_batch(batch, ids[some], labels[some], vectors[some], limits[some], floor[some], k,
                                       same_label)
                best = found if best is None else np.concatenate([best, found], axis=1)
            best = first_rows(best, k) if best is not None else None
        if best is not None:
            yield pa.record_batch([pa.array(best[0].astype(np.int32)), *map(pa.array, best[1:])],
                                  ["slot", "anchor_id", "id", "score"])

    place = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id"))
    return rows.mapInArrow(combine, FIRST).withColumn("place", place).where(F.col("place") <= k).drop("place")


def first_of_batch(batch: pa.RecordBatch, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, limits: np.ndarray,
                   floor: np.ndarray, k: int, same_label: bool) -> np.ndarray:
    """Slot, anchor, row and score of the first ``k`` rows per anchor and slot of one batch."""
    own = batch.column("id").to_numpy()
    order = np.argsort(own)
    own, label = own[order], batch.column("label").to_numpy()[order]
    scores = inner_products(vectors, matrix(batch.column("vector"))[order])
    allowed = (labels[:, None] == label) == same_label
    allowed &= (ids[:, None] != own) & (scores >= floor[:, None])
    found = []
    for slot in range(limits.shape[1]):
        inside = allowed & (scores <= limits[:, slot, None])
        if slot + 1 < limits.shape[1]:
            inside &= scores > limits[:, slot + 1, None]
        anchor, row = first_columns(scores, inside, k)
        found.append(np.stack([np.full(len(row), slot), ids[anchor], own[row], scores[anchor, row]]))
    return np.concatenate(found, axis=1)


def first_columns(scores: np.ndarray, inside: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores ``inside`` each row, ties by smaller column; as rows and columns."""
    width = scores.shape[1]
    least = np.iinfo(np.int64).min
    if width > k and np.abs(scores).max(initial=0) < (1 << 62) // width:
        key = np.where(inside, scores * width + np.arange(width - 1, -1, -1), least)
        column = np.argpartition(key, width - k, axis=1)[:, width - k:]
    else:
        column = np.argsort(~np.where(inside, scores, least), axis=1, kind="stable")[:, :k]
    row = np.repeat(np.arange(len(scores)), column.shape[1])
    kept = inside[row, column.ravel()]
    return row[kept], column.ravel()[kept]


def first_rows(rows: np.ndarray, k: int) -> np.ndarray:
    """The first ``k`` columns of each slot and anchor in a matrix of slot, anchor, row and score."""
    slot, anchor, row, score = rows = rows[:, np.lexsort((rows[2], ~rows[3], rows[0], rows[1]))]
    new = np.ones(len(slot), dtype=bool)
    new[1:] = (slot[1:] != slot[:-1]) | (anchor[1:] != anchor[:-1])
    begins = np.flatnonzero(new)
    return rows[:, np.arange(len(slot)) - begins[np.cumsum(new) - 1] < k]


def matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors as rows of whole numbers, shorter ones padded with zeros."""
    length = vectors.value_lengths().to_numpy()
    width = int(length.max(initial=0))
    out = np.zeros((len(length), width), dtype=np.int64)
    out[np.arange(width) < length[:, None]] = vectors.flatten().to_numpy()
    return out


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if width * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) < 2 ** 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def _windows(chosen: DataFrame, slots: DataFrame, positives: int, negatives: int, low: int) -> DataFrame:
    """Answer every positive's window from the slots, merging them from the lowest one up."""
    entry = F.struct((-F.col("score")).alias("minus"), "id")
    lists = slots.groupBy("anchor_id").agg(*[
        F.array_sort(F.collect_list(F.when(F.col("slot") == i, entry))).alias(f"up_to_{i}") for i in range(positives)])
    for i in reversed(range(positives - 1)):
        merged = F.array_sort(F.concat(f"up_to_{i}", f"up_to_{i + 1}"))
        lists = lists.withColumn(f"up_to_{i}", F.slice(merged, 1, negatives))
    answers = F.array(*[f"up_to_{i}" for i in range(positives)])
    rows = chosen.join(lists.select("anchor_id", answers.alias("answers")), "anchor_id") \
        .select("anchor_id", "positive_id", "positive_score", F.posexplode(F.get("answers", F.col("slot"))))
    score = -F.col("col.minus")
    enough = score.cast("decimal(20,0)") * 100 >= F.col("positive_score").cast("decimal(20,0)") * low
    return rows.where(enough).select("anchor_id", "positive_id", (F.col("pos") + 1).alias("rank"),
                                     F.col("col.id").alias("negative_id"), "positive_score",
                                     score.alias("negative_score"))
