"""Near-duplicate documents by circulant MinHash, with exact verification.

A document's signature needs two permutations only.  The first scatters its
shingles over the circle of 32-bit integers; the second, shifted around the
circle by one more step for every coordinate, yields all minima.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.near_copies import linked_components, signature_rows
from riskloom.llm.shingles import ShingleSets, minima
from riskloom.llm.tables import map_batches, read_table

BANDS = 24
ROWS = 4
JOB_WORDS = 4
DEFAULT_WORDS = 5


def permute(x: np.ndarray) -> np.ndarray:
    """The second permutation of the circle: odd factors and a folded shift, each of them invertible."""
    x = x * np.uint32(0x9E3779B1)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x85EBCA77)
    x ^= x >> np.uint32(13)
    x *= np.uint32(0xC2B2AE3D)
    return x


def circulant_signature(sets: ShingleSets, size: int = BANDS * ROWS) -> np.ndarray:
    """``size`` minima per text; the share of equal ones estimates the Jaccard similarity of two sets."""
    placed = (sets.hashes >> np.uint64(32)).astype(np.uint32)
    out = np.empty((sets.last - sets.first, size), dtype=np.uint32)
    for shift in range(size):
        out[:, shift] = minima(permute(placed - np.uint32(shift)), sets.starts, 0xFFFFFFFF)
    return out


def near_duplicates(docs: DataFrame, words: int = DEFAULT_WORDS) -> DataFrame:
    """Groups of near copies: ``doc_id, n_shingles, component_id, kept``, one row per document.

    Two documents are linked if their sets of ``words``-word shingles have a
    Jaccard similarity of at least 0.8.  ``component_id`` is the smallest
    doc_id reachable over links and ``kept`` marks that document.  24 bands
    of 4 coordinates propose a pair at exactly 0.8 with a probability above
    0.99999, and closer pairs more surely.  Null, empty and blank texts have
    no shingles and are linked with nothing.  Other columns are ignored.
    """
    def sign(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        return signature_rows(batch, words, circulant_signature, ROWS)

    docs = docs.select("doc_id", "text")
    signed = map_batches(docs, "doc_id long, n_shingles long, set_hash long, bands array<long>", sign)
    return linked_components(docs, signed, words).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = DEFAULT_WORDS) -> DataFrame:
    """``docs`` with only the first document of each group of near copies.

    Rows without a doc_id stay, as do rows that repeat one that is kept.
    """
    dropped = near_duplicates(docs, words).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table on four-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), JOB_WORDS)
