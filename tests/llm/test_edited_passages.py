"""Edited benchmark passages, found as by a search over every window."""

from __future__ import annotations

import random

from riskloom.llm import decontaminate


def grams(words: list[str]) -> set[str]:
    return {" ".join(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def likeness(a: set[str], b: set[str]) -> float:
    return sum(map(len, a & b)) / sum(map(len, a | b))


def test_cut_and_extended_passages_are_found(spark):
    rng = random.Random(12)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9)))
    items = {f"item{i}": [word() for _ in range(rng.choice([40, 60, 100]))] for i in range(6)}
    docs = {}
    for i in range(150):
        words = list(items[f"item{i % 6}"])
        for _ in range(rng.choice([1, 1, 2])):  # cut a few words here, add a few there
            at, n = rng.randrange(len(words)), rng.randint(0, len(words) // 16)
            words[at:at + n] = []
            at = rng.choice([0, rng.randrange(len(words)), len(words) - 5])
            words[at:at] = [word() for _ in range(rng.randint(0, len(words) // 16))]
        docs[i] = [word() for _ in range(rng.randint(0, 30))] + words + [word() for _ in range(rng.randint(0, 30))]
    docs[900] = items["item0"][9:] + [word() for _ in range(9)]
    want = {}
    for i, words in docs.items():
        for name, item in items.items():
            target, n = grams(item), len(item)
            best = max(likeness(grams(words[s:s + n]), target) for s in range(max(1, len(words) - n + 1)))
            if best >= 0.8:
                want[i, name] = best
    got = {(r.doc_id, r.item_id): r.similarity for r in decontaminate.benchmark_leaks(
        spark.createDataFrame([(i, " ".join(w)) for i, w in docs.items()], "doc_id long, text string"),
        spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id string, text string")).collect()}
    assert all(s >= 0.8 for s in got.values())
    found = len(set(got) & set(want)) / len(want)
    # SimHash may miss passages close to the limit.
    assert len(want) > 30 and found >= 0.97
