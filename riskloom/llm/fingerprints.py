"""Document fingerprints: MinHash over word shingles with universal hash functions.

A fingerprint is a string of 128 minima, four hexadecimal digits each.  The
share of equal minima estimates the Jaccard similarity of two texts' shingle
sets.  Bands of minima, joined in Spark, lead to exact near-copy groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.near_copies import linked_components, signature_rows
from riskloom.llm.shingles import ShingleSets, minima, mix, shingle_sets
from riskloom.llm.tables import map_batches

SIZE = 128
BANDS = 25
BAND_ROWS = 5
WORDS = 5


def universal_signature(sets: ShingleSets, size: int = SIZE) -> np.ndarray:
    """``size`` minima per text, each under its own function ``(a * x + b) >> 32`` of 32-bit shingles x."""
    factors = mix(np.arange(1, 2 * size + 1, dtype=np.uint64)).reshape(size, 2)
    x = sets.hashes >> np.uint64(32)
    out = np.empty((sets.last - sets.first, size), dtype=np.uint32)
    for i, (a, b) in enumerate(factors):
        out[:, i] = minima(((x * a + b) >> np.uint64(32)).astype(np.uint32), sets.starts, 0xFFFFFFFF)
    return out


def _fingerprints(texts: pa.Array, words: int) -> np.ndarray:
    """The low 16 bits of every minimum, as a matrix."""
    return np.concatenate([universal_signature(s).astype(np.uint16) for s in shingle_sets(texts, words)])


def fingerprint_columns(df: DataFrame, texts: dict[str, str], likeness: dict[str, tuple[str, str]],
                        words: int = WORDS) -> DataFrame:
    """Replace text columns by their fingerprints and compare them.

    ``texts`` maps text columns to fingerprint columns.  ``likeness`` maps new
    double columns to the two text columns whose fingerprints they compare (0
    to 1).  Other columns pass through.  Texts without words, null ones
    included, share one fingerprint and are alike among themselves only.
    """
    kept = [c for c in df.columns if c not in texts]

    def make(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        prints = {c: _fingerprints(batch.column(c), words) for c in texts}
        columns = {c: batch.column(c) for c in kept}
        for c, name in texts.items():
            digits = prints[c].astype(">u2").tobytes().hex()
            columns[name] = pa.array([digits[i:i + 4 * SIZE] for i in range(0, len(digits), 4 * SIZE)])
        for name, (a, b) in likeness.items():
            columns[name] = pa.array((prints[a] == prints[b]).mean(axis=1))
        yield pa.record_batch(columns)

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name in kept]
    fields += [f"{name} string" for name in texts.values()] + [f"{name} double" for name in likeness]
    return map_batches(df, ", ".join(fields), make)


def fingerprint_groups(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``doc_id, n_shingles, component_id``: groups of documents with a Jaccard similarity of 0.8 or more.

    Pairs are proposed by 25 bands of five minima, joined in Spark, and
    confirmed on full shingle sets.  A pair at exactly 0.8 shares a band with a
    probability above 0.9999.  Texts without words are linked with nothing.
    """
    def sign(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        return signature_rows(batch, words, lambda sets: universal_signature(sets, BANDS * BAND_ROWS), BAND_ROWS)

    docs = docs.select("doc_id", "text")
    signed = map_batches(docs, "doc_id long, n_shingles long, set_hash long, bands array<long>", sign)
    return linked_components(docs, signed, words)


def likeness_of(a: str, b: str):
    """The share of equal minima of two fingerprint columns, as a column expression."""
    equal = F.expr(f"aggregate(sequence(0, {SIZE - 1}), 0, (n, i) -> n + "
                   f"if(substring({a}, 4 * i + 1, 4) = substring({b}, 4 * i + 1, 4), 1, 0))")
    return equal / F.lit(float(SIZE))
