"""Packing into several lengths against the best packing of small inputs, and the Spark job on odd texts."""

import random

import pyarrow as pa

from riskloom.llm import token_ids
from riskloom.llm.variable_packing import cost, pack_segments, pack_variable

LENGTHS = (512, 1024, 2048, 4096, 8192)


def least_cost(sizes, bins=()):
    """The cost of the best packing, by trying every way to group the sizes."""
    if not sizes:
        return sum(cost(next(n for n in LENGTHS if n >= used)) for used in bins)
    first, rest = sizes[0], sizes[1:]
    grown = [bins[:i] + (used + first,) + bins[i + 1:] for i, used in enumerate(bins) if used + first <= LENGTHS[-1]]
    return min(least_cost(rest, option) for option in [*grown, (*bins, first)])


def packed(sizes):
    return pack_segments(token_ids.cut(sizes, LENGTHS[-1]), LENGTHS)


def test_close_to_the_best_packing():
    draw = random.Random(5)
    ratios = []
    for _ in range(150):
        top = draw.choice(LENGTHS)
        sizes = [draw.randint(1, top) for _ in range(draw.randint(1, 7))]
        bins = packed(sizes)
        assert sorted(s.size for _, own in bins for s in own) == sorted(sizes)
        assert all(sum(s.size for s in own) <= capacity for capacity, own in bins)
        ratios.append(sum(cost(capacity) for capacity, _ in bins) / least_cost(tuple(sizes)))
    assert max(ratios) < 1.3 and sum(ratios) / len(ratios) < 1.03


def test_lengths_follow_from_the_sizes():
    assert {capacity for capacity, _ in packed([510] * 40)} == {2048}
    assert {capacity for capacity, _ in packed([700] * 55)} == {8192}
    assert {capacity for capacity, _ in packed([500])} == {512}


def test_every_token_is_in_one_sequence(spark):
    # Made-up texts: null, empty, repeated and very long ones.
    texts = [None, "", "one two", "one two", "word " * 30_000, "ünï 漢字"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, capacity string")
    vocabulary = token_ids.vocabulary_path()
    spans = {}
    for row in pack_variable(docs, vocabulary).collect():
        assert row.used == sum(row.sizes) <= row.capacity
        for doc, start, size in zip(row.doc_ids, row.starts, row.sizes):
            spans.setdefault(doc, []).append((start, size))
    ranks = token_ids.read_ranks(vocabulary)
    for doc, text in enumerate(texts):
        end = 0
        for start, size in sorted(spans.get(doc, [])):
            assert start == end
            end += size
        assert end == (len(token_ids.encode(pa.array([text]), ranks)[0]) if text else 0)
    assert pack_variable(docs.limit(0), vocabulary).count() == 0


def test_each_vocabulary_has_its_own_encoder():
    letters = {bytes([b]): b for b in range(256)}
    text = pa.array(["abab"])
    assert len(token_ids.encode(text, letters)[0]) == 5
    assert len(token_ids.encode(text, letters | {b"ab": 256})[0]) == 3
