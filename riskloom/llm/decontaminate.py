"""Benchmark passages inside training documents, found with DataFrame functions only.

Texts are compared as words (runs of letters and digits, in lower case) in
shingles of five; a shorter item is one shingle.  A shingle weighs as much as
it has characters.  A passage is a leak if the weight of the shingles that it
shares with an item is at least 0.8 of the weight of both together.

1. Of each item, the heaviest shingles that make up more than a fifth of its
   weight are anchors: no leak can miss all of them.
2. Where a document has an anchor, the window that lies like the item around
   it, and is as long, gets a SimHash fingerprint.  If it is no leak, words may
   have been added or cut before the anchor; all windows that lie up to a
   SHIFT-th of the item's length off are then tried as well.
3. Fingerprints are cut into RADIUS + 1 blocks.  Two that differ in at most
   RADIUS bits agree in one block, so a join on blocks finds them all.
4. The shared weight of the remaining pairs is computed in full.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from riskloom.llm.tables import read_table

WORDS = 5
SIMILARITY = 0.8
RADIUS = 19
ANCHORS_PER_PASS = 1_000_000
#: With a ninth of the words added before an anchor, a window of the item's length can't be more than 0.8 alike.
SHIFT = 8


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _shingles(words: str) -> Column:
    """The distinct shingles of an array of words, as strings."""
    return F.expr(f"array_distinct(transform(sequence(0, greatest(size({words}) - {WORDS}, 0)), "
                  f"i -> array_join(slice({words}, i + 1, {WORDS}), ' ')))")


def _simhash(shingles: str) -> Column:
    """Bit b is set if the shingles whose hash has it outweigh the others."""
    return F.expr(f"""aggregate(sequence(0, 63), 0L, (bits, b) -> bits | if(
        aggregate({shingles}, 0, (sum, s) -> sum + if(getbit(xxhash64(s), b) = 1, length(s), -length(s))) > 0,
        shiftleft(1L, b), 0L))""")


def _with_shingles(df: DataFrame, words: Column, name: str) -> DataFrame:
    """Add the shingles of ``words``.  The explode of one element keeps Spark from copying
    their expression into every loop that reads them."""
    return df.withColumn("words_in", words).select(
        "*", F.explode_outer(F.array(_shingles("words_in"))).alias(name)).drop("words_in")


def _blocks(fingerprint: str) -> Column:
    """The fingerprint's RADIUS + 1 blocks, each with its number."""
    edges = [round(i * 64 / (RADIUS + 1)) for i in range(RADIUS + 2)]
    return F.array(*[F.expr(f"struct({i} as n, shiftrightunsigned({fingerprint}, {low}) & {(1 << high - low) - 1}L as bits)")
                     for i, (low, high) in enumerate(zip(edges, edges[1:]))])


def _weight(shingles: str) -> Column:
    return F.expr(f"aggregate({shingles}, 0L, (sum, s) -> sum + length(s))")


def _anchors(items: DataFrame) -> DataFrame:
    """``item_id, item, fingerprint, n_words, anchor, at``: the item's anchors and their word positions."""
    items = items.select("item_id", words_of(F.col("text")).alias("words")).where("size(words) > 0") \
        .distinct()  # copies of a row would add up in the weights below
    items = _with_shingles(items, F.col("words"), "item").withColumn("fingerprint", _simhash("item")) \
        .withColumn("n_words", F.size("words")).withColumn("weight", _weight("item")) \
        .withColumn("length", F.least("n_words", F.lit(WORDS)))
    rows = items.select("*", F.posexplode("item").alias("rank", "shingle"))
    heavier = Window.partitionBy("item_id", "words").orderBy(F.desc(F.length("shingle")), "rank") \
        .rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("before", F.coalesce(F.sum(F.length("shingle")).over(heavier), F.lit(0)))
    places = F.expr(f"filter(sequence(0, n_words - 1), i -> array_join(slice(words, i + 1, {WORDS}), ' ') = shingle)")
    return rows.where(F.col("before") <= (1 - SIMILARITY) * F.col("weight")) \
        .select("item_id", "item", "fingerprint", "n_words", "length", "words", F.explode(places).alias("at")) \
        .withColumn("anchor", _hash_at("at", WORDS)).drop("words")


def _hash_at(position: str, length: int) -> Column:
    """The hash of ``length`` words from a position on; words past the end count for nothing."""
    return F.xxhash64(*[F.get("words", F.col(position) + i) for i in range(length)])


def _regions(docs: DataFrame, anchors: DataFrame, length: int) -> DataFrame:
    """``doc_id, start, anchor, n_words, lead, region`` around the anchors of ``length`` words.

    ``start`` is where the item would begin.  The region begins ``lead`` words
    before it and ends as far behind the item's end.
    """
    docs = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    # An outer explode: for an inner one Spark adds filters that split every text again.
    places = docs.select("doc_id", "words", F.posexplode_outer("words").alias("position", "word"))
    hits = places.withColumn("anchor", _hash_at("position", length)).join(F.broadcast(anchors), "anchor")
    start = F.greatest(F.col("position") - F.col("at"), F.lit(0))
    room = F.ceil(F.col("n_words") / SHIFT).cast("int")
    return hits.withColumn("start", start).withColumn("lead", F.least(room, "start")).select(
        "doc_id", "start", "anchor", "n_words", "lead", F.array_join(
            F.slice("words", F.col("start") - F.col("lead") + 1, F.col("lead") + F.col("n_words") + room), " ")
        .alias("region")).distinct()


def _windows(regions: DataFrame, first: Column, last: Column) -> DataFrame:
    """``doc_id, start, anchor, passage``: the item-sized windows that begin ``first`` to ``last`` words into a region."""
    return regions.withColumn("words", F.split("region", " ")).withColumn("shift", F.explode(F.sequence(first, last))) \
        .select("doc_id", (F.col("start") - F.col("lead") + F.col("shift")).alias("start"), "anchor",
                F.array_join(F.slice("words", F.col("shift") + 1, F.col("n_words")), " ").alias("passage")).distinct()


def _leaks(windows: DataFrame, anchors: DataFrame) -> DataFrame:
    """``doc_id, item_id, best``: the similarity of each document's best window, and minus its start."""
    passages = _with_shingles(windows.groupBy("passage").agg(F.collect_set("anchor").alias("anchors")),
                              F.split("passage", " "), "found").withColumn("print", _simhash("found"))
    blocks = passages.select("passage", "found", "print", F.explode("anchors").alias("anchor")) \
        .select("*", F.explode(_blocks("print")).alias("block"))
    known = anchors.select("item_id", "item", "fingerprint", "anchor").distinct() \
        .select("*", F.explode(_blocks("fingerprint")).alias("block"))
    pairs = blocks.join(known, ["anchor", "block"]).where(F.expr(f"bit_count(print ^ fingerprint) <= {RADIUS}")) \
        .select("passage", "found", "item_id", "item").distinct()
    similarity = _weight("array_intersect(found, item)") / _weight("array_union(found, item)")
    leaks = pairs.select("passage", "item_id", similarity.alias("similarity")).where(F.col("similarity") >= SIMILARITY)
    return windows.select("doc_id", "start", "passage").distinct().join(leaks, "passage") \
        .groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", (-F.col("start")).alias("minus"))).alias("best"))


def benchmark_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item_id, start, similarity``: one row per document and item that it holds.

    ``start`` is the word at which the window found begins.  Null and
    empty texts match nothing; equal items are reported under each item_id.
    """
    anchors = _anchors(items).checkpoint()
    # The items are broadcast in passes of bounded size, so a benchmark of any size can be searched for.
    sizes = {r["length"]: r["count"] for r in anchors.groupBy("length").count().collect()}
    passes = [(length, part, -(-n // ANCHORS_PER_PASS)) for length, n in sizes.items()
              for part in range(-(-n // ANCHORS_PER_PASS))]
    near = anchors.select("anchor", "at", "n_words", "length").distinct()
    if not passes:
        return docs.select("doc_id").join(items.select("item_id"), F.lit(False)).select(
            "doc_id", "item_id", F.lit(0).alias("start"), F.lit(0.0).alias("similarity"))
    regions = reduce(DataFrame.union, [_regions(docs, near.where(
        (F.col("length") == length) & (F.expr(f"pmod(anchor, {of})") == part)).drop("length"), length)
        for length, part, of in passes]).checkpoint()
    aligned = _leaks(_windows(regions, F.col("lead"), F.col("lead")), anchors).checkpoint()
    # Anchors of items that are found already need no other windows.
    owners = anchors.select("anchor", "item_id", "n_words").distinct()
    rest = regions.join(owners, ["anchor", "n_words"]).join(aligned, ["doc_id", "item_id"], "left_anti") \
        .select(*regions.columns).distinct()
    last = F.greatest(F.size(F.split("region", " ")) - F.col("n_words"), F.lit(0))
    shifted = _leaks(_windows(rest, F.lit(0), last), anchors)
    return aligned.union(shifted).select(
        "doc_id", "item_id", (-F.col("best.minus")).alias("start"), "best.similarity")


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark passage; rows without a doc_id stay."""
    return docs.join(benchmark_leaks(docs, items).select("doc_id").distinct(), "doc_id", "left_anti")


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All passages of the ``benchmark`` table in the ``documents`` table."""
    return benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
