"""Documents as packed matrices of token ids, ready for training.

Best-fit-decreasing packing: segments go, longest first, into the open row
with the least room that still holds them.  Each task packs its own
documents batch by batch, so nothing is shuffled and memory stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.tables import map_batches, read_table
from riskloom.llm.token_ids import END_OF_TEXT, CapacityTree, Segment, cut, encode, read_ranks, vocabulary_path
from riskloom.session import run_dir

LENGTH = 2048
SCHEMA = ("row_id long, ids binary, used int, doc_ids array<long>, starts array<long>, "
          "cumulative_lengths array<int>, position_resets array<int>")


def best_fit_decreasing(segments: list[Segment], length: int) -> list[list[Segment]]:
    """Rows of at most ``length`` tokens; ``segments`` are sorted by falling size."""
    tree, rows = CapacityTree(length), []
    for segment in segments:
        room, row = tree.take(segment.size) or (length, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(segment)
        tree.add(room - segment.size, row)
    return rows


def pack_documents(docs: DataFrame, vocabulary: str, length: int = LENGTH) -> DataFrame:
    """One row per packed sequence of ``length`` token ids.

    ``ids`` holds little-endian 16-bit ids, filled up with the end-of-text id
    after ``used`` tokens.  Segment i of a row is tokens
    ``cumulative_lengths[i]`` to ``cumulative_lengths[i + 1]`` and belongs to
    ``doc_ids[i]``, from its token ``starts[i]`` on; positions start again
    from 0 at ``position_resets``.  Documents longer than a row are cut without
    loss.  Null and empty texts have no tokens and appear in no row.
    """
    ranks = read_ranks(vocabulary)
    counts: dict[int, int] = {}

    def make(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids = encode(batch.column("text"), ranks)
        docs_of = batch.column("doc_id").to_pylist()
        rows = best_fit_decreasing(cut([len(i) for i in ids], length), length)
        task = TaskContext.get().partitionId()
        first = counts.get(task, 0)
        counts[task] = first + len(rows)
        for begin in range(0, len(rows), 1000):
            part = rows[begin:begin + 1000]
            matrix = np.full((len(part), length), END_OF_TEXT, dtype="<u2")
            ends = [np.cumsum([0] + [s.size for s in row]).tolist() for row in part]
            for i, row in enumerate(part):
                matrix[i, :ends[i][-1]] = np.concatenate([ids[s.row][s.start:s.start + s.size] for s in row])
            yield pa.record_batch([
                pa.array([(task << 40) + first + begin + i for i in range(len(part))], pa.int64()),
                pa.array([row.tobytes() for row in matrix], pa.binary()),
                pa.array([e[-1] for e in ends], pa.int32()),
                pa.array([[docs_of[s.row] for s in row] for row in part], pa.list_(pa.int64())),
                pa.array([[s.start for s in row] for row in part], pa.list_(pa.int64())),
                pa.array(ends, pa.list_(pa.int32())),
                pa.array([e[:-1] for e in ends], pa.list_(pa.int32())),
            ], names=[field.split()[0] for field in SCHEMA.split(", ")])

    return map_batches(docs.select("doc_id", "text"), SCHEMA, make)


def write_packed(packed: DataFrame, path: str) -> DataFrame:
    """Store packed rows as Parquet files and read them back."""
    packed.write.option("compression", "zstd").parquet(path)
    return packed.sparkSession.read.parquet(path)


def pack_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table as stored rows of 2,048 token ids."""
    packed = pack_documents(read_table(spark, data_dir, "documents"), vocabulary_path())
    return write_packed(packed, run_dir(spark, "packed-ids"))
