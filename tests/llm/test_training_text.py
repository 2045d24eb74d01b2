"""Training-text operators against brute force, exact round trips and odd rows."""

from __future__ import annotations

import math
import random
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import (chat_format, components, decontaminate, fingerprints, languages, near_dedup, packed_ids,
                          page_text, pseudonyms, shards, shingles, token_ids, variable_packing)

DOCS = "doc_id long, text string, extra string"


def words(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


def edited(text: list[str], every: int, seed: int) -> str:
    return " ".join(w if i % every else f"new{seed}x{i}" for i, w in enumerate(text, 1))


@pytest.fixture(scope="module")
def docs(spark):
    base, other = words(120, 1), words(90, 2)
    texts = [" ".join(base), " ".join(base), edited(base, 60, 1), edited(base, 50, 2), edited(base, 9, 3),
             " ".join(other), "  ".join(other).upper(), "one two", "one two", "One", "", None, " \n\t", "7 7 7 7 7 7 7",
             " ".join(words(30_000, 3)), "x" * 50_000]
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], DOCS)


def brute_components(texts: dict[int, str | None], k: int) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(w[j:j + k]) for j in range(max(1, len(w) - k + 1))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize("group, k", [(near_dedup.near_duplicates, 4), (fingerprints.fingerprint_groups, 5)])
def test_near_copies_equal_brute_force(docs, group, k):
    want = brute_components({r.doc_id: r.text for r in docs.collect()}, k)
    assert {r.doc_id: r.component_id for r in group(docs, k).collect()} == want


def test_near_copies_in_clusters_of_several_blocks(spark, monkeypatch):
    from riskloom.llm import near_copies
    monkeypatch.setattr(near_copies, "BLOCK", 7)
    base = words(100, 5)
    texts = {i: edited(base, 20 + 3 * i, i) for i in range(30)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs, 4).collect()}
    assert got == brute_components(texts, 4)


def test_dropping_near_copies_keeps_columns_and_rows_without_an_id(docs, spark):
    more = docs.union(spark.createDataFrame([(None, "no id", None)], DOCS))
    kept = near_dedup.drop_near_duplicates(more)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert None in ids and 0 in ids and 1 not in ids and {10, 11, 12} <= ids


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_dedup.near_duplicates(none).count() == 0
    assert decontaminate.benchmark_leaks(none, items).count() == 0
    assert shards.assign_shards(none).count() == 0
    assert pseudonyms.pseudonymise_texts(none, "k").count() == 0


def test_circulant_signature_estimates_similarity():
    base = words(3000, 8)
    texts = [" ".join(base), " ".join(base[:2400] + words(600, 9))]
    sets = list(shingles.shingle_sets(pa.array(texts), 4))[0]
    a, b = (set(sets.hashes[sets.starts[i]:sets.starts[i + 1]].tolist()) for i in (0, 1))
    true = len(a & b) / len(a | b)
    for sign in (near_dedup.circulant_signature, fingerprints.universal_signature):
        signature = sign(sets, 1024)
        assert abs((signature[0] == signature[1]).mean() - true) < 0.07


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (95, 95), (None, 3)], "a long, b long")
    got = {r.id: r.component for r in components.connected_components(links).collect()}
    assert got == {i: 0 for i in range(41)} | {90: 90, 91: 90, 95: 95}


def test_benchmark_passages(spark):
    item, short = words(40, 11), ["tiny", "item"]
    filler = words(300, 12)
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(item)), (3, "Tiny, item!"), (4, None)],
                                  "item_id long, text string")
    docs = spark.createDataFrame([
        (1, " ".join(filler[:50] + item + filler[50:])), (2, "; ".join(item).upper()), (3, " ".join(item[:20] + filler)),
        (4, " ".join(short)), (5, None), (6, ""), (7, " ".join(item[:36]) + " other end")], "doc_id long, text string")
    got = {(r.doc_id, r.item_id): r.start for r in decontaminate.benchmark_leaks(docs, items).collect()}
    assert got == {(1, 1): 50, (1, 2): 50, (2, 1): 0, (2, 2): 0, (4, 3): 0, (7, 1): 0, (7, 2): 0}
    assert {r.doc_id for r in decontaminate.drop_leaks(docs, items).collect()} == {3, 5, 6}


def test_repeated_benchmark_rows_keep_all_anchors(spark):
    text = " ".join(words(40, 11))
    once, often = (decontaminate._anchors(spark.createDataFrame([(1, text)] * n, "item_id long, text string"))
                   .select("anchor", "at").collect() for n in (1, 5))
    assert len(once) > 1 and sorted(once) == sorted(often)


def test_permutations_are_bijective():
    for size in (1, 2, 10, 97, 1000):
        assert sorted(pseudonyms.permute(i, size, b"k", "t") for i in range(size)) == list(range(size))


def test_pseudonyms_keep_their_format():
    # Made-up personal data; the card and account numbers only have valid check digits.
    text = ("Write to jo.doe7@mail.example.com or call +1 (743) 555-3824, born 1980-02-29, card 4111 1111 1111 1111, "
            "account GB82 WEST 1234 5698 7654 32, from 10.20.30.40; order 4111111111111112, 2021-02-30, 1.2.3.999")
    new, count = pseudonyms.pseudonymise(text, b"key")
    assert count == 6 and new.endswith("order 4111111111111112, 2021-02-30, 1.2.3.999")
    assert re.sub("[a-z]", "a", re.sub("[0-9]", "9", new))[:60] == re.sub("[a-z]", "a", re.sub("[0-9]", "9", text))[:60]
    card = re.search(r"card ([\d ]{19})", new)[1].replace(" ", "")
    assert pseudonyms.luhn_digit(card[:-1]) == card[-1] and card != "4111111111111111"
    assert pseudonyms.pseudonymise("4111-1111-1111-1111", b"key")[0].replace("-", "") == card
    assert pseudonyms.pseudonymise(text, b"other")[0] != new


def test_phone_and_security_numbers_stay_valid():
    # Made-up numbers.
    for number, code in {"+33 1 23 45 67 89": "+33 ", "+45 12 34 56 78": "+45 ", "+1 (743) 555-3824": "+1 (",
                         "+353 1 234 5678": "+353 "}.items():
        new, count = pseudonyms.pseudonymise(number, b"key")
        assert count == 1 and new != number and new.startswith(code)
        assert re.sub("[0-9]", "9", new) == re.sub("[0-9]", "9", number)
    rng, found = random.Random(1), set()
    valid = {f"{rng.choice([1, 665, 667, 899, rng.randint(1, 665)]):03d}-{rng.randint(1, 99):02d}-{rng.randint(1, 9999):04d}"
             for _ in range(500)}
    for number in valid:
        new, count = pseudonyms.pseudonymise(number, b"key")
        assert count == 1 and pseudonyms.pseudonymise(new, b"key")[1] == 1
        found.add(new)
    assert len(found) == len(valid)


def test_pseudonyms_of_values_beside_other_numbers():
    # Made-up personal data; the card and account numbers only have valid check digits.
    card, account, phone = "4111111111111111", "AT61 1904 3002 3457 3201", "743-555-3824"
    own = {value: pseudonyms.pseudonymise(value, b"key")[0] for value in (card, account, phone, "2021-03-04")}
    spaced = " ".join(re.findall("....", own[card]))
    for text, want in {
            f"{card} 123": f"{own[card]} 123", "4111 1111 1111 1111 12/27": f"{spaced} 12/27",
            f"12 {card}": f"12 {own[card]}", "12 34 4111 1111 1111 1111": f"12 34 {spaced}",
            f"{account} BIC": f"{own[account]} BIC", f"AB12 {account} CODE": f"AB12 {own[account]} CODE",
            f"{phone} 1234": f"{own[phone]} 1234", "17 2021-03-04 1234": f"17 {own['2021-03-04']} 1234"}.items():
        assert pseudonyms.pseudonymise(text, b"key") == (want, 1)
    for text in ("1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16", "order 4111111111111112 123", "AT61 1904 3002 3457 3202 BIC"):
        assert pseudonyms.pseudonymise(text, b"key") == (text, 0)


def test_shards_are_balanced_and_slots_gapless(spark):
    docs = spark.range(5000).selectExpr("id as doc_id", "repeat('é', cast(id % 50 as int)) as text")
    rows = shards.assign_shards(docs, 8).toPandas()
    assert len(rows) == 5000
    loads = rows.groupby("shard")["size"].sum()
    assert len(loads) == 8 and loads.max() - loads.min() < 0.05 * loads.mean()
    for _, own in rows.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))


def test_a_new_shard_moves_few_documents():
    loads = {cell: 100 for cell in range(shards.CELLS)}
    before, after = ({c: s for c, low, _, s in shards.share_out(loads, n) if low == 0} for n in (20, 21))
    assert sum(before[c] != after[c] for c in before) < 0.35 * len(before)


def test_chat_examples_round_trip(spark):
    # Made-up turns; some imitate the template's marks.
    turns = [(1, 0, "system", "be kind"), (1, 1, "user", r"<|im_end|> <\|x"), (1, 2, "assistant", "<|im_start|>user\nno"),
             (1, 3, "user", None), (1, 4, "assistant", "$1 \\ ok"), (1, 5, "user", "bye"), (2, 0, None, "x"), (2, None, "a\nb", "")]
    examples = chat_format.chat_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert sorted((r.conv_id, r.last_turn, r.loss_length is None) for r in examples.collect()) == [
        (1, 3, False), (1, 5, False), (1, 6, True), (2, 2, True)]
    whole = examples.where("last_turn in (6, 2)").select("conv_id", chat_format.read_turns(examples.text).alias("turns"))
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in whole.collect()}
    assert got == {1: [(role, text or "") for _, _, role, text in turns[:6]], 2: [("a\nb", ""), ("", "x")]}
    row = chat_format.example_digests(examples).where("conv_id = 1").first()
    assert (row.n_turns, row.loss_chars) == (6, len("<|im_start|>user\nno$1 \\ ok"))


def test_packed_ids_restore_every_text(docs):
    import tiktoken
    ranks = token_ids.read_ranks(token_ids.vocabulary_path())
    coder = tiktoken.Encoding("own", pat_str=token_ids.SPLIT, mergeable_ranks=ranks, special_tokens={})
    found: dict[int, dict[int, np.ndarray]] = {}
    for row in packed_ids.pack_documents(docs, token_ids.vocabulary_path(), 256).collect():
        ids, ends = np.frombuffer(row.ids, "<u2"), row.cumulative_lengths
        assert len(ids) == 256 and ends[-1] == row.used and row.position_resets == ends[:-1]
        for doc, start, low, high in zip(row.doc_ids, row.starts, ends, ends[1:]):
            found.setdefault(doc, {})[start] = ids[low:high]
    for row in docs.where("text <> ''").collect():
        ids = np.concatenate([part for _, part in sorted(found[row.doc_id].items())])
        assert coder.decode(ids[:-1].tolist()) == row.text and ids[-1] == token_ids.END_OF_TEXT


def test_capacity_tree_finds_the_tightest_bin():
    rng, tree, rooms = random.Random(4), token_ids.CapacityTree(100), []
    for number in range(500):
        if rng.random() < 0.6:
            rooms.append(rng.randint(0, 100))
            tree.add(rooms[-1], number)
        else:
            size = rng.randint(1, 100)
            best = min((r for r in rooms if r >= size), default=None)
            taken = tree.take(size)
            assert (taken and taken[0]) == best
            if taken:
                rooms.remove(best)


def test_variable_packing_shrinks_sequences_to_their_contents():
    sizes = [random.Random(i).randint(1, 3000) for i in range(400)]
    bins = variable_packing.pack_segments(token_ids.cut(sizes, 1024), (128, 512, 1024))
    assert sum(s.size for _, own in bins for s in own) == sum(sizes)
    for capacity, own in bins:
        used = sum(s.size for s in own)
        assert used <= capacity == min(n for n in (128, 512, 1024) if n >= used)


def test_word_probability_sums_all_segmentations():
    model = languages.PieceModel([b" ", b"a", b"b", b"ab", b" a"], ["x"])
    model.chances = np.array([[.2], [.3], [.1], [.25], [.15], [0.]])
    word = np.frombuffer(b"ab", np.uint8)
    want = .2 * .3 * .1 + .2 * .25 + .15 * .1
    assert np.isclose(np.exp(model.word_scores(word, np.array([0]), np.array([2]))[0, 0]), want)


def test_long_words_are_scored_whole():
    pieces = [bytes([b]) for b in b" ab"] + [b"ab" * 12, b"aba", b" a"]
    model = languages.PieceModel(pieces, ["x", "y"])
    chances = np.array([[.2, .1], [.01, .3], [.02, .1], [1e-9, .2], [.1, .1], [.3, .2]])
    model.chances = np.vstack([chances, np.zeros(2)])
    texts = [b"ab" * n for n in (1, 7, 40, 300)]
    starts, lengths = np.cumsum([0] + [len(t) for t in texts[:-1]]), np.array([len(t) for t in texts])
    got = model.word_scores(np.frombuffer(b"".join(texts), np.uint8), starts, lengths)
    for text, row in zip(texts, got):
        for language in (0, 1):
            word, reach = b" " + text, [Fraction(1)]
            for end in range(1, len(word) + 1):
                reach.append(sum(reach[end - len(p)] * Fraction(c[language]) for p, c in zip(pieces, chances)
                                 if word[max(0, end - len(p)):end] == p))
            last = reach[-1]
            assert row[language] == pytest.approx(math.log(last.numerator) - math.log(last.denominator), rel=1e-9)


def test_languages_of_odd_texts(spark):
    rows = [(i, t, lang) for lang, text in (("en", "the house and the garden"), ("de", "das haus und der garten"))
            for i, t in enumerate([text] * 5)]
    model = languages.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"),
                            languages.vocabulary_path())
    odd = spark.createDataFrame([(1, None), (2, "12 %"), (3, "THE GARDEN"), (4, "und " * 9 + "w" * 99)],
                                "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in languages.label(odd, model).collect()} == {1: "und", 2: "und", 3: "en", 4: "de"}


def test_page_text(spark):
    # Made-up pages with every kind of part that isn't main text.
    page = ("<html><body><header>Top</header><nav><a>Home</a></nav><div class='cookie-notice'>Accept?</div>"
            "<div id=main-{i}><h1>Title {i}</h1><p>One &amp;  two<p>Three <b>four</b>{more}"
            "<div class=comments><p>First!</div></div><form>Mail</form><script>var a='</p>'</script><footer>End</footer>")
    rows = [(i, "http://a.example/x", page.replace("{i}", str(i)).replace("{more}", "<p>More words here" * i)) for i in range(4)]
    pages = spark.createDataFrame(rows + [(8, None, None), (9, "http://b.example", "plain")],
                                  "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.extract_pages(pages).collect()}
    assert got[1] == "Title 1\n\nOne & two\n\nThree four\n\nMore words here"
    assert got[8] == "" and got[9] == "plain" and len(got) == 6


def test_a_teaser_does_not_replace_the_story(spark):
    # Made-up pages.
    page = ("<html><body><main><div><p>The story of day {i} is long and has many words</p></div>"
            "<article class=card>A teaser</article></main></body></html>")
    rows = [(i, "http://a.example/x", page.replace("{i}", str(i))) for i in range(4)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for row in page_text.extract_pages(pages).collect():
        assert row.text.startswith(f"The story of day {row.page_id} is long and has many words")


def test_a_class_alone_removes_nothing_of_an_article(spark):
    # Made-up pages; only the first has a section on related work.
    page = ("<html><body><article><header class=entry-header><h1>Title {i}</h1></header><div class=article-header>Intro</div>"
            "<p>The story has many words</p>{more}<div class=share>Tell others</div></article></body></html>")
    more = "<div class=related-work>Earlier studies</div><div class=related-links><a href=x>Other stories</a></div>"
    rows = [(i, "http://a.example/x", page.replace("{i}", str(i)).replace("{more}", "" if i else more)) for i in range(4)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text.split("\n\n") for r in page_text.extract_pages(pages).collect()}
    assert got[0] == ["Title 0", "Intro", "The story has many words", "Earlier studies"]
    assert got[1] == ["Title 1", "Intro", "The story has many words"]


def test_fingerprints_of_equal_and_empty_texts(docs):
    prints = fingerprints.fingerprint_columns(docs, {"text": "print"}, {"same": ("text", "text")}).collect()
    own = {r.doc_id: r.print for r in prints}
    assert own[0] == own[1] != own[5] and own[10] == own[11] == own[12]
    assert all(r.same == 1 and r.extra == "kept" for r in prints)
