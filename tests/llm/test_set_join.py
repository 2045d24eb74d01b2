"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from riskloom.llm import set_join


def shingles(text: str | None, k: int = 4) -> set:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + k]) for i in range(max(1, len(found) - k + 1))} if found else set()


def brute_force(texts: dict[int, str | None]) -> dict[int, tuple[int, int, int]]:
    sets = {i: shingles(t) for i, t in texts.items()}
    near = {a: [b for b in sets if a != b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
            for a in sets}
    root = {a: a for a in sets}
    for _ in sets:
        root = {a: min([root[a], *[root[b] for b in near[a]]]) for a in sets}
    return {a: (len(sets[a]), root[a], len(near[a])) for a in sets}


def variants(rng: random.Random, families: int, copies: int) -> list[str]:
    """Families of texts, each with a few words changed, cut or added; all share one passage."""
    word = lambda: "".join(rng.choices("abcdefg", k=4))
    passage = [word() for _ in range(30)]
    out = []
    for _ in range(families):
        base = [word() for _ in range(rng.choice([3, 8, 40, 120]))] + passage * rng.choice([0, 1])
        for _ in range(copies):
            text = list(base)
            for _ in range(rng.randint(0, 4)):
                text[rng.randrange(len(text))] = word()
            out.append(" ".join(text[rng.choice([0, 0, 1, 6]) % len(text):]))
    return out


@pytest.mark.parametrize("load", [set_join.LOAD, 900])
def test_equals_all_pairs(spark, monkeypatch, load):
    """With a small load, clusters are cut into parts that meet in several tasks."""
    monkeypatch.setattr(set_join, "LOAD", load)
    texts = variants(random.Random(3), 12, 12)
    texts += [None, "", " \n\t", "One", "one", "one two", "ONE  two", "É é", "é É", texts[0], texts[0].upper(),
              "7 " * 50, "long " + "x" * 60_000, " ".join(map(str, range(20_000))), " ".join(map(str, range(19_990)))]
    docs = spark.createDataFrame([(i + 5, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, n_links int")
    rows = set_join.similar_documents(docs).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in rows} == \
        brute_force({i + 5: t for i, t in enumerate(texts)})


def test_empty_table(spark):
    assert set_join.similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
