"""How the sources of each language differ in their use of words.

Identical texts are collapsed first: each distinct text of a language is read
once, and its counts are weighted by how often every source holds it.  Two
sources are then compared over the terms that they use; what the others add
follows from the numbers of terms that share a count.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.tables import read_table
from riskloom.session import join_checked, ship_library_with_tasks, stored

#: Runs of letters: a-z and all that isn't ASCII, on lower-cased UTF-8.
TERM = re.compile(rb"[a-z\x80-\xff]+")
MIN_DOCUMENTS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000
#: Counts that a task gathers before it passes them on.
HELD = 500_000


def distinct_texts(docs: DataFrame) -> DataFrame:
    """``lang, text, sources``: each text once per language, with ``(source, copies)`` for every source that holds it.

    Copies are counted by the texts' SHA-256, so that frequent texts and the
    sources' lists are reduced before any text moves.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")]) \
        .withColumn("digest", F.sha2("text", 256))
    copies = docs.groupBy("lang", "digest", "source").agg(F.count("*").alias("copies")) \
        .groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "copies")).alias("sources"))
    texts = docs.where("text <> ''").groupBy("lang", "digest").agg(F.first("text").alias("text"))
    return texts.join(copies, ["lang", "digest"]).drop("digest")


def term_counts(texts: DataFrame) -> DataFrame:
    """``lang, source, term, count, documents`` from distinct texts: occurrences, and documents that hold the term.

    Tasks add up what they read, so a term still has several rows to be summed.
    """
    ship_library_with_tasks()

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = defaultdict(lambda: (Counter(), Counter())), 0
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            for lang, text, sources in zip(batch.column("lang").to_pylist(), texts, batch.column("sources").to_pylist()):
                found = Counter(TERM.findall(text.as_py().lower()))
                for source in sources:
                    copies = source["copies"]
                    count, documents = held[lang, source["source"]]
                    size -= len(count)
                    count.update(found if copies == 1 else {t: n * copies for t, n in found.items()})
                    documents.update(found.keys() if copies == 1 else dict.fromkeys(found, copies))
                    size += len(count)
                if size > HELD:
                    yield from counted(held)
                    held.clear()
                    size = 0
        yield from counted(held)

    out = texts.mapInArrow(partial, "lang string, source string, term string, count long, documents long")
    return out


def common_terms(counts: DataFrame, min_documents: int) -> DataFrame:
    """``lang, source, term, count, in_lang`` of the terms that ``min_documents`` documents of their language hold.

    All rows of a term meet in one partition, so the many rare terms go without being stored or moved again.
    """
    term = Window.partitionBy("lang", "term")
    return counts.repartition("lang", "term").groupBy("lang", "term", "source") \
        .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents")) \
        .select("lang", "source", "term", "count", F.sum("count").over(term).alias("in_lang"),
                F.sum("documents").over(term).alias("documents")) \
        .where(F.col("documents") >= min_documents).drop("documents")


def counted(held: dict) -> Iterator[pa.RecordBatch]:
    for (lang, source), (count, documents) in held.items():
        n = len(count)
        yield pa.record_batch({
            "lang": pa.array([lang] * n, pa.string()), "source": pa.array([source] * n, pa.string()),
            "term": pa.array(count.keys(), pa.binary()).cast(pa.string()), "count": pa.array(count.values(), pa.int64()),
            "documents": pa.array([documents[t] for t in count], pa.int64())})


def share(count: Column, total: Column, terms: Column) -> Column:
    """``1 + floor(10**9 * (count + 2) / (total + 2 * terms))``, exact for any count; null without terms."""
    parts = (count + 2).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.when(terms > 0, F.call_function("div", parts, (total + 2 * terms).cast("decimal(20,0)")) + 1)


def divergence(p: Column, q: Column) -> Column:
    """One term's part of the distance of two distributions: ``floor((p - q)**2 / (p + q))``."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def audit_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank``: how far each source is from the others, and its typical terms.

    Terms are runs of letters, A-Z in lower case.  A language keeps the terms
    that at least ``min_documents`` of its documents hold.  Every source gives
    each of them a share of its words (:func:`share`).

    * ``part`` 'pair': ``item`` is another source of the language and ``value``
      the sum of :func:`divergence` over all kept terms; 0 if there are none.
    * ``part`` 'term': ``item`` is one of the first ``top_terms`` terms that
      the source uses more than its language does; ``value`` is their part.

    ``rank`` counts from the highest value, ties by item.  Null columns count
    as empty text, and documents without terms still make their source occur.
    """
    kept = stored(common_terms(term_counts(distinct_texts(docs)), min_documents))
    langs = kept.select("lang", "term", "in_lang").distinct().groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"))
    groups = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct() \
        .join(kept.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left") \
        .join(langs, "lang", "left").na.fill(0)
    groups = stored(groups.withColumn("p0", share(F.lit(0), F.col("total"), F.col("terms"))))
    used = stored(join_checked(kept, groups, ["lang", "source"]).select(
        "lang", "source", "term", "p0", share(F.col("count"), F.col("total"), F.col("terms")).alias("p"),
        share(F.col("in_lang"), F.col("lang_total"), F.col("terms")).alias("q")))
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    terms = used.where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        divergence(F.col("p"), F.col("q")).alias("value")).withColumn("rank", place).where(F.col("rank") <= top_terms)
    return _pairs(groups, used).withColumn("rank", place).unionByName(terms)


def _pairs(groups: DataFrame, used: DataFrame) -> DataFrame:
    """The distance of every two sources of a language, from the terms that they use.

    A term that only one of the two uses meets the other's share for a count
    of 0, so such terms are summed by share.  Terms of both are joined, and
    correct what the two sums took for granted.
    """
    a, b, a0, b0 = F.col("p"), F.col("other_p"), F.col("p0"), F.col("other_p0")
    others = groups.select("lang", F.col("source").alias("other"), F.col("p0").alias("other_p0"))
    neither = join_checked(groups, others, "lang").where("source <> other").select(
        "lang", "source", "other", F.coalesce(F.col("terms") * divergence(a0, b0), F.lit(0)).alias("value"))
    shares = used.groupBy("lang", "source", "p0", "p").agg(F.count("*").alias("n"))
    one = join_checked(shares, others, "lang").where("source <> other").select(
        "lang", "source", "other", (F.col("n") * (divergence(a, b0) - divergence(a0, b0))).alias("value"))
    one = one.union(one.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value"))
    other = used.select("lang", "term", F.col("source").alias("other"), F.col("p0").alias("other_p0"),
                        F.col("p").alias("other_p"))
    both = used.join(other, ["lang", "term"]).where("source < other").groupBy("lang", "source", "other").agg(
        F.sum(divergence(a, b) - divergence(a, b0) - divergence(a0, b) + divergence(a0, b0)).alias("value"))
    both = both.union(both.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value"))
    return neither.union(one).union(both).groupBy("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item")) \
        .agg(F.sum("value").alias("value"))


def audit_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source audit of the whole ``documents`` table."""
    return audit_sources(read_table(spark, data_dir, "documents"))
