"""Exact similarity join of documents on word shingles, with answers shared between alike sets.

Documents with similar shingle sets are found in three steps:

* An index lists each set under its rarest shingles only, which two similar
  sets can't all miss.  Its lists are cut into blocks by set size, and a set's
  position in its own order of shingles tells which blocks it may skip.
* Sets that meet in a block form clusters, which are dealt to tasks.
* In a task, one set's overlaps with all others are counted from the index.
  Those of a similar set follow from them: only the shingles in which the two
  differ are looked up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.components import connected_components
from riskloom.llm.shingles import ShingleSets, mix, shingle_sets, totals
from riskloom.llm.tables import map_batches, read_table
from riskloom.session import join_checked, ship_library_with_tasks

PERCENT = 85
WORDS = 4
LOAD = 250_000
#: Shingle hashes below this, a third of all, come first in every set's order.
FIRST_HASHES = (1 << 64) // 3
#: Sizes whose ratio is at least PERCENT differ by one block at most.
BLOCK_RATIO = 0.84


def _listed(docs: DataFrame, words: int) -> DataFrame:
    """The shingles under which each set may be indexed: ``set_id, size, spare, token``.

    A set of n shingles shares at least PERCENT % of them with any similar
    set.  In any order of shingles, the two therefore have one in common among
    the others plus one, the set's prefix.  Only shingles that can be in a
    prefix are listed; ``spare`` says how many more there are.
    """
    def rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for sets in shingle_sets(batch.column("text"), words):
            size = np.diff(sets.starts)
            owner = np.repeat(np.arange(len(size)), size)
            prefix = size - (PERCENT * size + 99) // 100 + 1
            listed = np.maximum(prefix, np.bincount(owner, sets.hashes < FIRST_HASHES, len(size)).astype(np.int64))
            chosen = np.arange(len(owner)) - sets.starts[owner] < listed[owner]
            owner = owner[chosen]
            yield pa.record_batch({
                "set_id": pa.array(set_ids(sets)[owner]), "size": pa.array(size[owner].astype(np.int32)),
                "spare": pa.array((listed - prefix)[owner].astype(np.int32)),
                "token": pa.array(sets.hashes[chosen].view(np.int64))})

    return map_batches(docs.select("text"), "set_id long, size int, spare int, token long", rows)


def set_ids(sets: ShingleSets) -> np.ndarray:
    return totals(mix(sets.hashes), sets.starts).view(np.int64)


def index_blocks(listed: DataFrame) -> DataFrame:
    """``set_id, token, block``: the index blocks in which each set looks for partners.

    Prefixes hold the rarest listed shingles; those of a single set can't lead
    to a partner.  A token's sets are cut into blocks by size.  A set at
    position i of its order shares at most size - i shingles from there on, so
    it skips the block of larger sets unless that is enough for them.
    """
    token, own = Window.partitionBy("token"), Window.partitionBy("set_id")
    later = F.expr(f"token < 0 or token >= {FIRST_HASHES}")
    shared = listed.select("*", F.count("*").over(token).alias("common"), F.min("set_id").over(token).alias("least"),
                           F.max("set_id").over(token).alias("most")).where("least <> most").drop("least", "most").distinct()
    ranked = shared.select("*", F.count("*").over(own).alias("shared"),
                           F.row_number().over(own.orderBy(later, "common", "token")).alias("place"))
    prefix = ranked.where("place <= shared - spare")
    # Before the shared shingles stand those of this set alone: prefix + spare - shared of them.  Without spare ones,
    # some of them may come later and don't count.
    length = F.col("size") - F.ceil(F.col("size") * PERCENT / 100) + 1
    alone = F.when(F.col("spare") > 0, length + F.col("spare") - F.col("shared")).otherwise(0)
    left = F.col("size") - (alone + F.col("place") - 1)
    largest = F.floor(left * (100 + PERCENT) / PERCENT) - F.col("size")
    first, last = _size_block(F.col("size")), _size_block(F.greatest(F.col("size"), largest))
    return prefix.select("set_id", "token", F.explode(F.sequence(first, last)).alias("block"))


def _size_block(size: Column) -> Column:
    return F.floor(F.log(size) / -np.log(BLOCK_RATIO))


def similar_documents(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``doc_id, n_shingles, component_id, n_links``, one row per document.

    Two documents are linked if 100 times their sets' intersection is at least
    85 times the union.  ``component_id`` is the smallest doc_id reachable over
    links and ``n_links`` the number of other documents linked directly.
    Null, empty and blank texts have no shingles and are linked with nothing.
    Equal sets are compared once.  Columns other than ``doc_id`` (unique, never
    null) and ``text`` are ignored.
    """
    def sizes(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for sets in shingle_sets(batch.column("text"), words):
            yield pa.record_batch({"doc_id": batch.column("doc_id").slice(sets.first, sets.last - sets.first),
                                   "n_shingles": pa.array(np.diff(sets.starts).astype(np.int64)),
                                   "set_id": pa.array(set_ids(sets))})

    docs = docs.select("doc_id", "text")
    members = map_batches(docs, "doc_id long, n_shingles long, set_id long", sizes).checkpoint()
    classes = members.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.first("n_shingles").alias("n_shingles")).checkpoint()
    clusters = connected_components(_meetings(index_blocks(_listed(docs, words)).checkpoint())) \
        .withColumnRenamed("id", "set_id").join(classes, "set_id").drop("set_id")
    compared = _compare(join_checked(docs.withColumnRenamed("doc_id", "id"), _dealt(clusters).checkpoint(), "id"),
                        words).checkpoint()
    merged = connected_components(compared.where("id <> root").select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = compared.groupBy("id").agg(F.sum("links").alias("links"))
    found = classes.drop("n_shingles").join(merged, "id", "left").join(links, "id", "left").select(
        "set_id", F.coalesce("component", "id").alias("root"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return members.join(found, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"),
        F.coalesce("links", F.lit(0)).alias("n_links"))


def _meetings(blocks: DataFrame) -> DataFrame:
    """Links from each set to the smallest id in every index block that it shares with others."""
    heads = blocks.groupBy("token", "block").agg(F.min("set_id").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    return blocks.join(heads, ["token", "block"]).where("set_id <> b").select(F.col("set_id").alias("a"), "b")


def _dealt(clusters: DataFrame) -> DataFrame:
    """Deal clusters to tasks of about LOAD shingles: ``id, task, part, own, copies``.

    Small clusters share a task.  A large one is cut into parts, every two of
    which meet in a task.  ``own`` marks the one task in which a part's sets
    are also counted as links of each other.
    """
    sized = clusters.select("id", "component", "copies", (F.col("n_shingles") + 50).alias("load"))
    sizes = sized.groupBy("component").agg(F.sum("load").alias("total")) \
        .withColumn("parts", F.ceil(F.col("total") / LOAD).cast("int")).checkpoint()
    sized = join_checked(sized, sizes, "component").withColumn("part", F.expr("cast(pmod(xxhash64(id), parts) as int)"))
    tasks = sizes.where("parts = 1").agg(F.greatest(F.lit(1), F.ceil(F.sum("total") / LOAD)).alias("tasks"))
    shared = sized.where("parts = 1").join(F.broadcast(tasks)).select(
        "id", F.expr("concat('s', pmod(xxhash64(component), tasks))").alias("task"), "part",
        F.lit(True).alias("own"), "copies")
    cut = sized.where("parts > 1").withColumn("other", F.expr("explode(sequence(0, parts - 1))")) \
        .where("other <> part").select(
            "id", F.expr("concat_ws('-', component, least(part, other), greatest(part, other))").alias("task"), "part",
            F.expr("other = (part + 1) % parts").alias("own"), "copies")
    return shared.union(cut)


def _compare(texts: DataFrame, words: int) -> DataFrame:
    """``id, root, links``: the smallest id that a set reaches within its task, and how many documents it links to."""
    ship_library_with_tasks()

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        sets = list(shingle_sets(rows.column("text").combine_chunks(), words))
        column = {c: rows.column(c).to_numpy() for c in ("id", "part", "own", "copies")}
        root, links = join_sets(np.concatenate([s.hashes for s in sets]),
                                np.concatenate([np.diff(s.starts) for s in sets]), **column)
        return pa.table({"id": column["id"], "root": root, "links": links})

    return texts.groupBy("task").applyInArrow(compare, "id long, root long, links long")


def join_sets(hashes: np.ndarray, sizes: np.ndarray, id: np.ndarray, part: np.ndarray, own: np.ndarray,
              copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join sets with each other: the smallest id that each reaches, and the copies of all that it is linked to.

    ``hashes`` holds the sets one after another, ``sizes`` long each.  Links
    inside a part count only where ``own`` is true.
    """
    by_size = np.argsort(sizes, kind="stable")
    place = np.empty_like(by_size)
    place[by_size] = np.arange(len(sizes))
    owner, size, n = place[np.repeat(np.arange(len(sizes)), sizes)], sizes[by_size], len(sizes)
    token, count = np.unique(hashes, return_inverse=True, return_counts=True)[1:]
    shared = count[token] > 1
    token, owner = token[shared], owner[shared]
    # The index: every shared shingle's sets in order of size, so that sizes out of reach are skipped as one block.
    entries = np.sort(token * n + owner)
    listed = entries % n
    order = np.argsort(owner * (len(count) + 1) + token)
    members = np.split(token[order], np.searchsorted(owner[order], np.arange(1, n)))
    part, own, copies = part[by_size], own[by_size], copies[by_size]
    smallest, links = id[by_size].copy(), np.zeros(n, dtype=np.int64)

    def overlaps(tokens: np.ndarray, low: int, high: int) -> np.ndarray:
        begin, end = np.searchsorted(entries, tokens * n + low), np.searchsorted(entries, tokens * n + high)
        length = end - begin
        at = np.arange(length.sum()) + np.repeat(begin - np.cumsum(length) + length, length)
        return np.bincount(listed[at] - low, minlength=high - low)

    def answer(x: int, overlap: np.ndarray, low: int, high: int) -> np.ndarray:
        similar = 100 * overlap >= PERCENT * (size[x] + size[low:high] - overlap)
        similar[x - low] = False
        found = np.flatnonzero(similar) + low
        if len(found):
            links[x] = copies[found[(part[found] != part[x]) | own[x]]].sum()
            reached = np.unique(np.append(smallest[found], smallest[x]))
            if len(reached) > 1:
                smallest[np.isin(smallest, reached)] = reached[0]
        return found

    done = np.zeros(n, dtype=bool)
    for x in range(n):
        if done[x] or not len(members[x]):
            continue
        # Wide enough for the partners of every set that is similar to x.
        low = int(np.searchsorted(size, size[x] * PERCENT ** 2 // 10_000))
        high = int(np.searchsorted(size, size[x] * 10_000 // PERCENT ** 2 + 1, "right"))
        overlap = overlaps(members[x], low, high)
        for y in answer(x, overlap, low, high):
            if not done[y]:
                gained = np.setdiff1d(members[y], members[x], assume_unique=True)
                lost = np.setdiff1d(members[x], members[y], assume_unique=True)
                answer(y, overlap + overlaps(gained, low, high) - overlaps(lost, low, high), low, high)
                done[y] = True
        done[x] = True
    return smallest[place], links[place]


def join_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Similar documents of the whole ``documents`` table."""
    return similar_documents(read_table(spark, data_dir, "documents"))
