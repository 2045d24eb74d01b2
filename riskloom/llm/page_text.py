"""Main text of web pages, by deducing each host's page templates.

1. Every page is read as tokens.  A token is an element with its path, such as
   ``html/body/nav/ul``, or a block of text with the path it stands at.
2. Tokens of one host that occur equally often on each of its pages have the
   same occurrence vector and form an equivalence class.  A class is valid on
   more than a quarter of the host's pages, so a host may have several layouts.
3. Elements of valid classes that occur once a page frame the template and nest
   by their paths.  A text in a class with such elements belongs to the template
   if its own element does: a notice on every page of a layout, say.  One among
   repeated elements, such as an article's paragraphs, fills a slot.  Where the
   texts of a class make up half of a page, the pages are copies of each other,
   and their text is kept.
4. Between these tokens lie the slots.  The main text is in the innermost
   ``article`` or ``main`` of the frame with over half of the text around it;
   without one, in the innermost element with nearly all of the text.  Text
   inside links doesn't count.  Headings and paragraphs beside it belong to it.
5. Elements that serve other ends (menus, forms, adverts, comments and the like)
   are left out.  A class or id alone removes nothing from the main text: the
   element must also be part of the frame or hold mostly links.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.tables import map_batches, read_table

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong "
                   "sub sup time tt u var".split())
UNSEEN = frozenset("script style noscript template head title svg iframe object canvas".split())
ASIDE = frozenset("nav footer aside form button select textarea menu dialog".split())
#: Words in an element's class or id that mark it as something other than main text.
ASIDE_WORDS = frozenset("nav navbar menu breadcrumb breadcrumbs header masthead footer sidebar aside cookie cookies "
                        "consent notice banner popup modal ad ads advert adverts advertisement promo sponsor sponsored "
                        "comment comments disqus replies reviews share social related newsletter subscribe search login".split())
#: An element that ends an open one of the same kind, since authors leave these unclosed.
SELF_ENDING = frozenset("p li dt dd tr td th option".split())
MAIN = frozenset({"article", "main"})
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that belong to the main text when they stand beside it.
BESIDE = HEADINGS | frozenset("p header hgroup blockquote figure figcaption pre".split())
#: Fewest pages on which a repeated text can be told from a coincidence.
REPEATS = 3
#: Most template tokens that are sent to every executor (16 bytes each).
BROADCAST_TOKENS = 2_000_000


class PageParser(HTMLParser):
    """Collects a page's blocks of text, each with its path and its characters inside links."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.path: list[str] = []
        self.tokens: Counter[str] = Counter()
        self.blocks: list[tuple[str, str, int]] = []
        self.words: list[str] = []
        self.linked = self.links = 0

    def end_block(self) -> None:
        if text := " ".join("".join(self.words).split()):
            self.blocks.append(("/".join(self.path), text, self.linked))
        self.words, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.words.append(" ")
            return
        self.links += tag == "a"
        named = dict(attrs)
        names = re.findall("[a-z]+", f"{named.get('class') or ''} {named.get('id') or ''}".lower())
        if tag in INLINE and not ASIDE_WORDS & set(names):
            return
        self.end_block()
        if tag in SELF_ENDING and self.path and self.path[-1].split(".")[0] == tag:
            self.path.pop()
        self.path.append(".".join([tag, *names]))
        self.tokens["/".join(self.path)] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        open_tags = [token.split(".")[0] for token in self.path]
        if tag in open_tags and (tag not in INLINE or open_tags[-1] == tag):
            self.end_block()
            while self.path.pop().split(".")[0] != tag:
                pass

    def handle_data(self, data: str) -> None:
        self.words.append(data)
        self.linked += len(data) if self.links else 0


def parse(html: str | None) -> PageParser:
    parser = PageParser()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser


def is_aside(token: str) -> bool:
    """Whether an element serves another end than the main text."""
    tag, *names = token.split(".")
    return tag in ASIDE or tag in UNSEEN or bool(ASIDE_WORDS & set(names))


def _paths(path: str) -> Iterator[str]:
    """The path and those of all elements around it."""
    while path:
        yield path
        path = path.rpartition("/")[0]


def token_key(path: str, text: str = "") -> int:
    """A token as a signed 64-bit number."""
    return xxhash.xxh3_64_intdigest(f"{path}\n{text}") - (1 << 63)


PAGE = token_key("")


def page_tokens(html: str | None) -> Iterator[tuple[int, bool, int, int]]:
    """``(token, is_text, times, characters outside links)`` for the whole page, its elements and its texts."""
    parser = parse(html)
    chars, texts = Counter(), Counter()
    for path, text, linked in parser.blocks:
        if not any(map(is_aside, path.split("/"))):
            size = max(0, len(text) - linked)
            chars[""] += size
            texts[path, text] += 1
            for outer in _paths(path):
                chars[outer] += size
    yield PAGE, False, 1, chars[""]
    for path, times in parser.tokens.items():
        yield token_key(path), False, times, chars[path]
    for (path, text), times in texts.items():
        yield token_key(path, text), True, times, times * len(text)


def token_vectors(pages: DataFrame) -> DataFrame:
    """``host, token, is_text, vector, pages, total, chars``: each token's occurrences on a host's pages.

    ``vector`` is a digest of (page, count) pairs: equal for tokens that occur
    equally often on every page.  Texts on too few pages to repeat are left out.
    """
    def count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows = [(host, page, *token) for host, page, html in
                zip(*(batch.column(c).to_pylist() for c in ("host", "page_id", "html"))) for token in page_tokens(html)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                         ["host", "page_id", "token", "is_text", "n", "chars"])

    counted = map_batches(pages.select("host", F.coalesce("page_id", F.lit(0)).alias("page_id"), "html"),
                          "host string, page_id long, token long, is_text boolean, n long, chars long", count)
    return counted.groupBy("host", "token", "is_text").agg(
        F.bit_xor(F.xxhash64("page_id", "n")).alias("vector"), F.count("*").alias("pages"),
        F.sum("n").alias("total"), F.sum("chars").alias("chars")).where(f"not is_text or pages >= {REPEATS}")


def templates(vectors: DataFrame) -> DataFrame:
    """``host, frame, repeated``: each host's template.

    ``frame`` maps the elements that frame it to their characters on an average
    page, and ``repeated`` lists its texts.  Both are bounded by the size of a
    page, as every token is on more than a quarter of the host's pages.
    """
    hosts = vectors.where(F.col("token") == PAGE).select(
        "host", F.col("pages").alias("host_pages"), (F.col("chars") / F.col("pages")).alias("page_chars"))
    classes = vectors.where("total = pages").join(hosts, "host") \
        .where("4 * pages > host_pages and (pages > 1 or host_pages = 1)") \
        .withColumn("chars", F.col("chars") / F.col("pages")) \
        .groupBy("host", "vector", "pages", "page_chars").agg(
            F.collect_list(F.expr("if(is_text, null, struct(token, chars))")).alias("elements"),
            F.collect_list(F.expr("if(is_text, token, null)")).alias("texts"),
            F.sum(F.expr("if(is_text, chars, 0)")).alias("text_chars"))
    framed = F.when((F.size("elements") > 0) & (2 * F.col("text_chars") < F.col("page_chars")), F.col("texts"))
    return classes.groupBy("host").agg(
        F.map_from_entries(F.flatten(F.collect_list("elements"))).alias("frame"),
        F.flatten(F.collect_list(framed)).alias("repeated"))


def main_slot(elements: Iterable[str], frame: dict[int, float]) -> str:
    """The path of the element that holds a page's main text; empty for the whole page.

    ``elements`` are the page's paths, outer ones first.
    """
    slot, size, named = "", frame.get(PAGE, 0), False
    for path in elements:
        chars = frame.get(token_key(path), 0)
        main = path.rpartition("/")[2].split(".")[0] in MAIN
        if path.startswith(f"{slot}/" if slot else "") and (2 * chars > size if main else not named and 5 * chars > 4 * size):
            slot, size, named = path, chars, named or main
    return slot


def main_text(html: str | None, frame: dict[int, float], repeated: frozenset[int] = frozenset()) -> str:
    """A page's main text, given its host's template."""
    parser = parse(html)
    slot = main_slot(parser.tokens, frame)
    outer = slot.split("/") if slot else []
    size, links = Counter(), Counter()
    for path, text, linked in parser.blocks:
        for outside in _paths(path):
            size[outside] += len(text)
            links[outside] += linked

    def serves_other_ends(path: list[str], tags: list[str], at: int) -> bool:
        in_main = not MAIN.isdisjoint(tags[:at])
        if tags[at] in ASIDE or tags[at] in UNSEEN or tags[at] == "header" and not in_main and tags[at - 1:at] in ([], ["body"]):
            return True
        words = ASIDE_WORDS.intersection(path[at].split(".")[1:])
        # An article's own header holds its title.
        if in_main or len(outer) > 2:
            words -= {"header"}
        whole = "/".join(path[:at + 1])
        return bool(words) and (len(outer) <= 2 or token_key(whole) in frame or 2 * links[whole] > size[whole])

    def belongs(block: str, text: str) -> bool:
        path = block.split("/") if block else []
        tags = [token.split(".")[0] for token in path]
        shared = next((i for i, (a, b) in enumerate(zip(path, outer)) if a != b), min(len(path), len(outer)))
        if shared < len(outer):
            beside = tags[shared:]
            if not beside or not BESIDE.issuperset(beside) or "header" in beside and HEADINGS.isdisjoint(beside):
                return False
        return not any(serves_other_ends(path, tags, at) for at in range(shared, len(path))) \
            and not (token_key(block) in frame and token_key(block, text) in repeated)

    return "\n\n".join(text for path, text, _ in parser.blocks if belongs(path, text))


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page.

    Character references are decoded, white space within a block is one space,
    and blocks are joined by an empty line.  Pages without a url share one
    host; a null or empty page has the empty text.
    """
    host = F.coalesce(F.regexp_extract(F.lower("url"), r"^[a-z]+://([^/:?#]+)", 1), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    hosts = templates(token_vectors(pages).checkpoint()).checkpoint()
    tokens = hosts.agg(F.sum(1 + F.size("frame") + F.size("repeated"))).first()[0] or 0

    def make(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts = [main_text(html, dict(frame or ()), frozenset(repeated or ())) for html, frame, repeated in
                 zip(*(batch.column(c).to_pylist() for c in ("html", "frame", "repeated")))]
        yield pa.record_batch({"page_id": batch.column("page_id"), "url": batch.column("url"),
                               "text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())})

    found = pages.join(F.broadcast(hosts) if tokens <= BROADCAST_TOKENS else hosts, "host", "left")
    return map_batches(found.select("page_id", "url", "html", "frame", "repeated"),
                       "page_id long, url string, text string, n_chars long", make)


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of the whole ``pages`` table."""
    return extract_pages(read_table(spark, data_dir, "pages"))
