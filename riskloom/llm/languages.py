"""Language identification by unigram pieces, summed over every segmentation of a word.

Each language has a probability for every piece of a fixed public
vocabulary.  The probability of a word is the sum, over all ways to cut it
into pieces, of the product of their probabilities; a forward pass over the
word's bytes finds it.  A text's score is the product over its words.

Words are runs of letters and their marks in lower case, with a leading space.
Every single byte is a piece, so no word is impossible.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.shingles import mix, slices, text_buffers, word_hashes
from riskloom.llm.tables import map_batches, read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Longer words aren't learned from; texts are scored with all their words.
LONGEST_LEARNED = 32
#: Bytes after which probabilities are scaled, so that long words don't vanish.
SCALED_EVERY = 16
SAMPLE_PER_LANGUAGE = 800
ROUNDS = 3
CACHED_WORDS = 1_000_000
UNDETERMINED = "und"

#: The bytes of words in texts whose other characters have become spaces.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[97:123] = LETTERS[128:] = True


def read_pieces(path: str) -> list[bytes]:
    """The vocabulary's pieces made of letters with at most one leading space, and all single bytes."""
    with open(path, "rb") as lines:
        pieces = {base64.b64decode(line.split()[0]).lower() for line in lines if line.strip()}
    words = {p for p in pieces if LETTERS[list(p.removeprefix(b" "))].all() and p != b" "}
    return sorted(words | {bytes([b]) for b in range(256)})


class PieceModel:
    """Piece probabilities of several languages, one column each; the last row stands for no piece."""

    def __init__(self, pieces: list[bytes], languages: list[str]):
        self.languages = languages
        self.longest = max(map(len, pieces))
        padded = np.zeros((len(pieces), self.longest), dtype=np.uint8)
        for i, piece in enumerate(pieces):
            padded[i, :len(piece)] = list(piece)
        sizes = np.array([len(p) for p in pieces])
        keys = _span_keys(padded, self.longest, starts=1)[np.arange(len(pieces)), 0, sizes - 1]
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        start = np.where(sizes == 1, 1e-4, 1.0)[:, None] * np.ones(len(languages))
        self.set_counts(start)

    def set_counts(self, counts: np.ndarray) -> None:
        """Turn expected counts into probabilities; a little mass for every piece keeps all words possible."""
        counts = counts + 0.01
        self.chances = np.vstack([counts / counts.sum(axis=0), np.zeros(counts.shape[1])])

    def lattice(self, words: np.ndarray) -> np.ndarray:
        """The piece that starts at each byte with each length, for a matrix of zero-padded words."""
        keys = _span_keys(words, min(self.longest, words.shape[1]))
        place = np.searchsorted(self.keys, keys).clip(0, len(self.keys) - 1)
        return np.where(self.keys[place] == keys, self.order[place], len(self.keys))

    def steps(self, lattice: np.ndarray, start: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """The sizes of pieces that start at a byte, with the words that have one and the piece."""
        for size in range(1, min(lattice.shape[2], lattice.shape[1] - start) + 1):
            piece = lattice[:, start, size - 1]
            rows = np.flatnonzero(piece < len(self.keys))
            if len(rows):
                yield size, rows, piece[rows]

    def forward(self, lattice: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The probability of reaching every byte, summed over segmentations, per word and language.

        It is scaled; the second array has the logarithms of the factors by byte.
        """
        n, width, _ = lattice.shape
        reach = np.zeros((width + 1, n, self.chances.shape[1]))
        reach[0] = 1
        scale = np.zeros(reach.shape)
        for start in range(width):
            if start % SCALED_EVERY == 0 and start:
                # Padding is never reached; it keeps its zeros.
                factor = np.where(reach[start] > 0, reach[start], 1.0)
                reach[start:start + lattice.shape[2]] /= factor
                scale[start:] += np.log(factor)
            for size, rows, piece in self.steps(lattice, start):
                reach[start + size, rows] += reach[start, rows] * self.chances[piece]
        return reach, scale

    def word_scores(self, data: np.ndarray, start: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log probability per word and language, for words of ``data`` given by start and length."""
        out = np.empty((len(start), len(self.languages)))
        for part, words in _parts(data, start, lengths):
            reach, scale = self.forward(self.lattice(words))
            at = lengths[part] + 1, np.arange(len(part))
            out[part] = np.log(reach[at]) + scale[at]
        return out

    def expected_counts(self, data: np.ndarray, start: np.ndarray, lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each piece occurs in the words, weighted over all segmentations; ``counts`` per word and language."""
        total = np.zeros_like(self.chances)
        for part, words in _parts(data, start, lengths):
            lattice = self.lattice(words)
            reach, scale = self.forward(lattice)
            reach *= np.exp(scale)
            rest = np.zeros_like(reach)
            rest[lengths[part] + 1, np.arange(len(part))] = 1
            for at in range(words.shape[1] - 1, -1, -1):
                for size, rows, piece in self.steps(lattice, at):
                    rest[at, rows] += rest[at + size, rows] * self.chances[piece]
            weight = counts[part] / rest[0]
            for at in range(words.shape[1]):
                for size, rows, piece in self.steps(lattice, at):
                    used = reach[at, rows] * self.chances[piece] * rest[at + size, rows] * weight[rows]
                    for language in range(used.shape[1]):
                        total[:, language] += np.bincount(piece, used[:, language], len(total))
        return total[:-1]


def _parts(data: np.ndarray, start: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Up to 1000 words of similar length, fewer where they are long: their numbers, and their bytes as padded rows."""
    order, first = np.argsort(lengths, kind="stable"), 0
    while first < len(order):
        last = min(first + 1000, len(order))
        while last > first + 1 and lengths[order[last - 1]] * (last - first) > 64_000:
            last = first + max(1, (last - first) // 2)
        yield order[first:last], _word_matrix(data, start[order[first:last]], lengths[order[first:last]])
        first = last


def _span_keys(words: np.ndarray, longest: int, starts: int | None = None) -> np.ndarray:
    """A 64-bit key for every span of up to ``longest`` bytes, by word, start and length - 1.

    With ``starts``, only spans from the first so many bytes get one.  Spans
    that reach into the padding get key 0, which no piece has.
    """
    n, width = words.shape
    keys = np.zeros((n, starts or width, longest), dtype=np.uint64)
    for start in range(keys.shape[1]):
        key = np.zeros(n, dtype=np.uint64)
        inside = np.ones(n, dtype=bool)
        for size in range(1, min(longest, width - start) + 1):
            byte = words[:, start + size - 1]
            inside &= byte > 0
            key = (key + byte + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
            keys[:, start, size - 1] = np.where(inside, key | np.uint64(1), 0)
    return keys


def _lowered(texts: pa.Array) -> pa.Array:
    """Texts in lower case, with a space for all that is neither a letter nor a mark on one."""
    return pc.replace_substring_regex(pc.utf8_lower(texts.cast(pa.large_string()).fill_null("")), r"[^\p{L}\p{M}]+", " ")


def _word_matrix(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Words with a leading space as rows of bytes, padded with zeros."""
    place = np.arange(length.max(initial=0))
    letters = np.where(place < length[:, None], data[np.minimum(start[:, None] + place, len(data) - 1)], 0)
    return np.concatenate([np.full((len(start), 1), 32), letters], axis=1).astype(np.uint8)


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang, word, n``: how often each word occurs in the texts of each language."""
    def count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        data, offsets = text_buffers(_lowered(batch.column("text")))
        langs = batch.column("lang").to_pandas().to_numpy()
        for first, last in slices(offsets):
            own = data[offsets[first]:offsets[last]]
            hashes, text, start, end = word_hashes(own, offsets[first:last + 1] - offsets[first], LETTERS)
            short = end - start <= LONGEST_LEARNED
            hashes, text, start, length = hashes[short], text[short], start[short], (end - start)[short]
            names, code = np.unique(langs[first:last].astype(str), return_inverse=True)
            key = mix(hashes) + code[text].astype(np.uint64)
            _, at, n = np.unique(key, return_index=True, return_counts=True)
            yield pa.record_batch({
                "lang": pa.array(names[code[text[at]]].tolist(), pa.string()),
                "word": pa.array([own[s:s + w].tobytes() for s, w in zip(start[at], length[at])], pa.binary()),
                "n": pa.array(n.astype(np.int64))})

    counted = map_batches(docs.select("lang", "text"), "lang string, word binary, n long", count)
    return counted.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def train(docs: DataFrame, vocabulary: str, per_language: int = SAMPLE_PER_LANGUAGE) -> PieceModel:
    """Fit piece probabilities to labelled documents by expectation maximisation.

    The sample holds about ``per_language`` documents of each language (all of
    them where there are fewer), picked by a hash of doc_id.  Rows without text
    or language are left out.
    """
    docs = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    sizes = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, per_language / n)]) \
        if sizes else F.lit(None)
    picked = docs.where(F.expr("pmod(xxhash64(doc_id), 1000000) / 1000000") < share[F.col("lang")]) if sizes else docs
    counts = word_counts(picked).toPandas()
    languages = sorted(sizes)
    model = PieceModel(read_pieces(vocabulary), languages)
    if len(counts):
        table = counts.pivot_table(index="word", columns="lang", values="n", fill_value=0, aggfunc="sum")
        table = table.reindex(columns=languages, fill_value=0)
        lengths = np.array([len(w) for w in table.index])
        data = np.frombuffer(b"".join(table.index), dtype=np.uint8)
        for _ in range(ROUNDS):
            model.set_counts(model.expected_counts(data, np.cumsum(lengths) - lengths, lengths, table.to_numpy(dtype=float)))
    return model


def label(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, found from each whole text alone.

    Existing columns of these names give way.  ``lang_pred`` is `und` with score 0 where the text is null or has no
    letter, or where the model knows no language.  ``score`` is the winner's
    share of the languages' mean probabilities per word.
    """
    languages = np.array(model.languages + [UNDETERMINED], dtype=object)
    known: dict[int, int] = {}
    scores: list[np.ndarray] = []

    def look_up(data, hashes, start, length) -> np.ndarray:
        distinct, at, code = np.unique(hashes, return_index=True, return_inverse=True)
        if len(known) > CACHED_WORDS:
            known.clear()
            scores.clear()
        rows = np.fromiter((known.get(h, -1) for h in distinct.tolist()), np.int64, len(distinct))
        if len(new := np.flatnonzero(rows < 0)):
            rows[new] = len(known) + np.arange(len(new))
            known.update(zip(distinct[new].tolist(), rows[new].tolist()))
            scores.append(model.word_scores(data, start[at[new]], length[at[new]]))
            if len(scores) > 1 and len(scores[-2]) < 4 * len(scores[-1]) or len(scores) > 20:
                scores[:] = [np.concatenate(scores)]
        return (scores[0] if len(scores) == 1 else np.concatenate(scores))[rows][code]

    def make(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        data, offsets = text_buffers(_lowered(batch.column("text")))
        best, share = np.full(batch.num_rows, len(languages) - 1), np.zeros(batch.num_rows)
        for first, last in slices(offsets) if model.languages else ():
            own = data[offsets[first]:offsets[last]]
            hashes, text, start, end = word_hashes(own, offsets[first:last + 1] - offsets[first], LETTERS)
            if len(hashes):
                by_word = look_up(own, hashes, start, end - start)
                total = np.stack([np.bincount(text, column, last - first) for column in by_word.T], axis=1)
                n = np.bincount(text, minlength=last - first)
                mean = (total - total.max(axis=1, keepdims=True)) / np.maximum(n, 1)[:, None]
                best[first:last] = np.where(n > 0, total.argmax(axis=1), len(languages) - 1)
                share[first:last] = np.where(n > 0, 1 / np.exp(mean).sum(axis=1), 0)
        texts = batch.column("text").cast(pa.large_string()).fill_null("")
        lettered = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
        yield pa.record_batch({c: batch.column(c) for c in kept} | {
            "lang_pred": pa.array(languages[np.where(lettered, best, len(languages) - 1)], pa.string()),
            "score": pa.array(np.where(lettered, share, 0.0))})

    docs = docs.drop("lang_pred", "score")
    kept = docs.columns
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return map_batches(docs, f"{fields}, lang_pred string, score double", make)


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, kept out of training to measure accuracy."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the three quarters that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = train(docs.where(~is_held_out(F.col("doc_id"))), vocabulary_path())
    return label(docs.select("doc_id", "text"), model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
