"""Best-fit packing into sequences of several permitted lengths.

Documents go, longest first, into the open sequence with the least room that
holds them.  Where none does, a new one opens.  Its length is the one that costs
least per token once the documents still to come have filled it, so lengths
follow from the sizes at hand.  In the end each sequence shrinks to the shortest
permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.tables import map_batches, read_table
from riskloom.llm.token_ids import CapacityTree, Segment, cut, encode, read_ranks, vocabulary_path

LENGTHS = (512, 1024, 2048, 4096, 8192)
SEQUENCE_COST = 64
ATTENTION_SCALE = 65536
SCHEMA = "bin_id long, capacity int, used int, doc_ids array<long>, starts array<long>, sizes array<int>"


def cost(length: int) -> float:
    """What a sequence costs to train on: a fixed part, its tokens, and attention, which grows with the square."""
    return SEQUENCE_COST + length + length * length / ATTENTION_SCALE


def filled(falling: list[int], at: int, length: int) -> int:
    """Tokens in a sequence of ``length`` that takes segment ``at`` and then the longest later ones that fit.

    ``falling`` holds the negative sizes of all segments, longest first.
    """
    room = length
    while at < len(falling):
        room += falling[at]
        at = bisect_left(falling, -room, at + 1)
    return length - room


def pack_segments(segments: list[Segment], lengths: tuple[int, ...]) -> list[tuple[int, list[Segment]]]:
    """``(capacity, segments)`` of every sequence; ``segments`` are sorted by falling size."""
    lengths = tuple(sorted(lengths))
    tree, bins, falling = CapacityTree(lengths[-1]), [], [-s.size for s in segments]
    for at, segment in enumerate(segments):
        room, number = tree.take(segment.size) or (0, len(bins))
        if number == len(bins):
            room = min((n for n in lengths if n >= segment.size), key=lambda n: cost(n) / filled(falling, at, n))
            bins.append([])
        bins[number].append(segment)
        tree.add(room - segment.size, number)
    return [(next(n for n in lengths if n >= sum(s.size for s in own)), own) for own in bins]


def pack_variable(docs: DataFrame, vocabulary: str, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """One row per sequence: its capacity, tokens used, and the documents' token ranges in it.

    Range i is ``sizes[i]`` tokens of ``doc_ids[i]``, from its token
    ``starts[i]`` on.  Documents longer than the longest sequence are cut
    without loss.  Null and empty texts have no tokens and appear in no row.
    Each task packs its own documents, so nothing is shuffled.
    """
    ranks = read_ranks(vocabulary)
    counts: dict[int, int] = {}

    def make(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sizes = [len(ids) for ids in encode(batch.column("text"), ranks)]
        docs_of = batch.column("doc_id").to_pylist()
        bins = pack_segments(cut(sizes, max(lengths)), lengths)
        task = TaskContext.get().partitionId()
        first = counts.get(task, 0)
        counts[task] = first + len(bins)
        yield pa.record_batch([
            pa.array([(task << 40) + first + i for i in range(len(bins))], pa.int64()),
            pa.array([capacity for capacity, _ in bins], pa.int32()),
            pa.array([sum(s.size for s in own) for _, own in bins], pa.int32()),
            pa.array([[docs_of[s.row] for s in own] for _, own in bins], pa.list_(pa.int64())),
            pa.array([[s.start for s in own] for _, own in bins], pa.list_(pa.int64())),
            pa.array([[s.size for s in own] for _, own in bins], pa.list_(pa.int32())),
        ], names=[field.split()[0] for field in SCHEMA.split(", ")])

    return map_batches(docs.select("doc_id", "text"), SCHEMA, make)


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table packed into sequences of 512 to 8,192 tokens."""
    return pack_variable(read_table(spark, data_dir, "documents"), vocabulary_path())
