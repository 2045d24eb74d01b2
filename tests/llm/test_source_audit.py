"""The source audit against sums over every kept term of every two sources."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from riskloom.llm import source_audit

SCHEMA = "doc_id long, text string, lang string, source string, value string"


def brute_force(rows: list[tuple]) -> set[tuple]:
    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, _ in rows:
        text, lang, source = text or "", lang or "", source or ""
        groups.add((lang, source))
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t)
                 for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        counts[lang, source].update(found)
        documents[lang].update(set(found))
    out = set()
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in documents[lang].items() if n >= 10]
        sources = [s for g, s in groups if g == lang]
        whole = sum((counts[lang, s] for s in sources), Counter())

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10 ** 9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p, q = {s: shares(counts[lang, s]) for s in sources}, shares(whole)
        part = lambda a, b: (a - b) ** 2 // (a + b)
        for s in sources:
            pairs = {o: sum(part(p[s][t], p[o][t]) for t in kept) for o in sources if o != s}
            terms = {t: part(p[s][t], q[t]) for t in kept if counts[lang, s][t] and p[s][t] > q[t]}
            for name, values, most in (("pair", pairs, len(pairs)), ("term", terms, 10)):
                order = sorted(values, key=lambda i: (-values[i], i.encode()))
                out |= {(lang, s, name, i, values[i], r) for r, i in enumerate(order[:most], 1)}
    return out


@pytest.mark.parametrize("held", [source_audit.HELD, 5])
def test_equals_sums_over_all_terms(spark, monkeypatch, held):
    """With little room for counts, tasks pass them on after every text."""
    monkeypatch.setattr(source_audit, "HELD", held)
    rng = random.Random(11)
    vocabulary = ["The", "the", "été", "ÉTÉ", "naïve", "don't", "a1b", "日本", "—"] + [f"w{chr(97 + i)}" for i in range(26)]
    rows = []
    for i in range(300):
        lang, source = rng.choice(["en", "fr", None]), rng.choice(["web", "books", "news", "", None])
        k = {"web": 12, "books": 25}.get(source, len(vocabulary))
        rows.append((i, " ".join(rng.choices(vocabulary[:k], k=rng.randint(0, 40))), lang, source, "x"))
    rows += [(1000 + i, rows[3][1], "en", rng.choice(["web", "news"]), None) for i in range(80)]
    rows += [(2000, None, "en", "silent", None), (2001, "", "de", "a", None), (2002, "12 34", "de", "b", None),
             (2003, "one " * 50_000, "en", "long", None), (2003, "one " * 50_000, "en", "long", None)]
    got = source_audit.audit_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    want = brute_force(rows)
    assert len(got) == len(want)
    assert set(map(tuple, got)) == want


def test_without_documents(spark):
    assert source_audit.audit_sources(spark.createDataFrame([], SCHEMA)).collect() == []
