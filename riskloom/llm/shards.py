"""Documents dealt to shards by a consistent-hash ring with bounded loads.

The ring has CELLS cells.  Each shard owns virtual nodes at hashed cells, and
a document belongs to the first node clockwise of its own cell.  A shard takes
no more than LOAD times the mean load; what overflows goes on clockwise to the
next shard with room.  Loads are therefore balanced by law, while a new shard
moves few documents.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.tables import read_table

CELLS = 1 << 14
NODES = 128
LOAD = 1.001
ROW_BYTES = 16
SHARDS = 40


def ring(shards: int) -> list[int]:
    """The shard that owns each cell: that of the first virtual node at or after it."""
    nodes: dict[int, int] = {}
    for shard in range(shards):
        for node in range(NODES):
            digest = hashlib.sha256(f"{shard}:{node}".encode()).digest()
            nodes.setdefault(int.from_bytes(digest[:8], "big") % CELLS, shard)
    owner, owners = nodes[min(nodes)], [0] * CELLS
    for cell in reversed(range(CELLS)):
        owner = owners[cell] = nodes.get(cell, owner)
    return owners


def share_out(loads: dict[int, int], shards: int) -> list[tuple[int, int, int, int]]:
    """``(cell, low, high, shard)``: who takes which stretch of each cell's bytes.

    All cells first fill their own shard; then the overflow of each moves
    clockwise, over shards with room left.
    """
    owners, limit = ring(shards), -(-sum(loads.values()) * LOAD // shards)
    room, taken, over = [limit] * shards, [], []
    for cell, load in sorted(loads.items()):
        own = int(min(load, room[owners[cell]]))
        room[owners[cell]] -= own
        if own:
            taken.append((cell, 0, own, owners[cell]))
        if own < load:
            over.append((cell, own, load))
    for cell, low, high in over:
        step = cell
        while low < high:
            step = (step + 1) % CELLS
            if part := int(min(high - low, room[owners[step]])):
                room[owners[step]] -= part
                taken.append((cell, low, low + part, owners[step]))
                low += part
    return taken


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every document.

    ``size`` is the text's UTF-8 bytes plus 16, or 16 for a null text.  Where two
    shards share a cell, the document on the border goes to the one that takes most of it.
    ``slot`` numbers a shard's documents from 0 without gaps.  The texts are
    read once and never shuffled.
    """
    rows = docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.expr(f"cast(pmod(xxhash64(doc_id), {CELLS}) as int)").alias("cell"))
    in_cell = Window.partitionBy("cell").orderBy("doc_id", "text_crc32")
    rows = rows.withColumn("end", F.sum("size").over(in_cell.rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("place", F.row_number().over(in_cell)).checkpoint()
    # At most one row per cell reaches the driver, however many documents there are.
    loads = {r["cell"]: r["load"] for r in rows.groupBy("cell").agg(F.max("end").alias("load")).collect()}
    spark = docs.sparkSession
    stretches = spark.createDataFrame(share_out(loads, shards) if loads else [],
                                      "cell int, low long, high long, shard int")
    middle = F.col("end") - F.col("size") / 2
    placed = rows.join(F.broadcast(stretches), "cell").where((middle >= F.col("low")) & (middle < F.col("high")))
    before = Window.partitionBy("shard").orderBy("cell", "low")
    firsts = placed.groupBy("shard", "cell", "low").agg(F.min("place").alias("first"), F.count("*").alias("n")) \
        .withColumn("offset", F.sum("n").over(before) - F.col("n")).select("cell", "low", "first", "offset")
    return placed.join(F.broadcast(firsts), ["cell", "low"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place") - F.col("first")).alias("slot"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table in 40 shards of nearly equal bytes."""
    return assign_shards(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
