"""Extract the article of a web page by rules over its text blocks, in two passes.

The first pass decides the blocks that speak for themselves: prose, with enough
stop words, length and few links, is article; link lists and whatever lies in a
menu, advert, form or comment section is not.  All other blocks, mostly short
ones such as headings and one-line paragraphs, are ambiguous.  In the second
pass each of them takes the label of its nearest decided neighbour, where a
neighbour in the same part of the page is nearer than one beyond its border.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldgrade.llm.documents import table

MOST_LINKS = 0.3
LEAST_STOP_WORDS = 0.15
PROSE_CHARACTERS = 70
FORM_PROSE_CHARACTERS = 200
# Below this share of stop words over a whole page its language is not among the listed ones, and they decide nothing.
KNOWN_LANGUAGE = 0.05

# Frequent function words of English, German, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset("""
a an and are as at be been by for from had has have he her his i in is it its not of on or that the their they this to was were which will with you
als am auch auf aus bei das dem den der des die ein eine einer für im ist mit nach nicht sich sie sind und von war wie wird zu zum zur
au aux avec ce cette dans de du elle en est et il la le les leur mais ne ou par pas plus pour que qui se ses sont sur un une
al como con del el ella era es esta fue las lo los más no para pero por su sus y ya
che di e gli non per sono della o os da do das dos em um uma na não het een van niet dat ook""".split())

# Elements whose text is no part of the page's visible prose.
SKIPPED = frozenset("script style template noscript title textarea select button iframe object svg math canvas audio video xmp noembed noframes".split())
OTHER_PARTS = frozenset("nav aside footer menu dialog".split())
ARTICLES = frozenset("article main".split())
CONTAINERS = OTHER_PARTS | ARTICLES | frozenset("html body div section header form ul ol dl table blockquote figure details fieldset center".split())
BREAKS = CONTAINERS | frozenset("address caption dd dt figcaption h1 h2 h3 h4 h5 h6 head hgroup hr legend li p pre search summary tbody tfoot thead tr".split())
SPACES = frozenset("br td th wbr input img".split())

# Pieces of class names, ids and roles that mark parts beside the article.
OTHER_NAMES = frozenset("""
ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline comment comments complementary consent contentinfo
cookie cookies copyright disqus dialog footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices notification pager
pagination popup promo promotion reactions recommended related replies respond search share sharing sidebar signup social sponsor sponsored
subscribe subscription tags teaser toolbar widget widgets""".split())
NEGATIONS = ("has", "no", "with", "without", "hide", "is")

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>|<[a-zA-Z/!?][^<>]*\Z""", re.S)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)(?:hidden(?=[\s/=]|$)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.I)
WORD = re.compile(r"[^\W\d_]+")


@dataclass
class Block:
    """Text between two breaks; `border` is the least depth passed since the block before."""

    text: str
    linked: int
    depth: int
    border: int
    part: str
    in_article: bool
    label: bool | None = None


@dataclass
class Reader:
    """The open containers of a page and the blocks read so far."""

    blocks: list[Block] = field(default_factory=list)
    # (element, part it opens or lies in, whether it lies in an article)
    open: list[tuple[str, str, bool]] = field(default_factory=lambda: [("", "", False)])
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    border: int = 0

    def end_block(self) -> None:
        text = " ".join(html.unescape("".join(self.pieces)).split())
        if text:
            self.add(text, None)
        self.pieces, self.linked = [], 0

    def add(self, text: str, label: bool | None) -> None:
        depth = len(self.open)
        self.blocks.append(Block(text, self.linked, depth, min(self.border, depth), self.open[-1][1], self.open[-1][2], label))
        self.border = depth

    def enter(self, name: str, attributes: str) -> None:
        _, part, in_article = self.open[-1]
        if name == "main":
            part = ""
        elif name in OTHER_PARTS or (name == "header" and not in_article) or (name not in ("html", "body") and beside_article(attributes)):
            part = "other"
        elif name == "form":
            part = part or "form"
        elif name == "article" and part == "form":
            part = ""
        self.open.append((name, part, in_article or (name in ARTICLES and not part)))
        if name in ARTICLES and not part:
            self.border = min(self.border, len(self.open))
            self.add("", True)

    def leave(self, name: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == name:
                del self.open[at:]
                self.border = min(self.border, at)
                return


def beside_article(attributes: str) -> bool:
    """Whether an element's names say that it is an advert, menu, comment section or the like, or hidden."""
    if not attributes:
        return False
    if HIDDEN.search(attributes):
        return True
    for found in NAMES.findall(attributes):
        for name in re.sub("([a-z])([A-Z])", r"\1-\2", "".join(found)).lower().split():
            words = re.split("[^a-z]+", name)
            if words[0] not in NEGATIONS and not OTHER_NAMES.isdisjoint((words[0], words[-1])):
                return True
    return False


def read_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order; an article's start is an empty block that is decided."""
    reader, at, link = Reader(), 0, False
    while found := TAG.search(page, at):
        text = page[at:found.start()]
        reader.pieces.append(text)
        reader.linked += link * len(text)
        at = found.end()
        closing, name, attributes = found[1], (found[2] or "").lower(), found[3]
        if name in SKIPPED and not closing:
            if not attributes.endswith("/"):
                end = re.compile(f"</{name}[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            reader.pieces.append(" ")
        elif name == "a":
            link = not closing
        elif name in SPACES:
            reader.pieces.append(" ")
        elif name in BREAKS:
            reader.end_block()
            if name in CONTAINERS:
                reader.leave(name) if closing else reader.enter(name, attributes)
    reader.pieces.append(page[at:])
    reader.end_block()
    return reader.blocks


def decide(blocks: list[Block], stop_words: frozenset[str]) -> None:
    """First pass: label the blocks that are clearly article or clearly not."""
    words = [WORD.findall(block.text.lower()) for block in blocks]
    stops = [sum(word in stop_words for word in found) for found in words]
    least = LEAST_STOP_WORDS if sum(stops) >= KNOWN_LANGUAGE * sum(map(len, words)) else 0
    for block, found, stop in zip(blocks, words, stops):
        size = len(block.text)
        if block.label is not None:
            continue
        if block.part == "other" or block.linked > MOST_LINKS * size or "©" in block.text:
            block.label = False
        elif block.part == "form":
            block.label = size >= FORM_PROSE_CHARACTERS and stop >= least * len(found)
        elif size >= PROSE_CHARACTERS and stop >= least * len(found):
            block.label = True
    # Where a page marks its article and most prose lies in it, prose elsewhere is not part of it.
    prose = [0, 0]
    for block in blocks:
        prose[block.in_article] += len(block.text) if block.label else 0
    if any(block.in_article for block in blocks) and prose[1] >= prose[0]:
        for block in blocks:
            block.label = block.label if block.in_article else False


def nearest(blocks: list[Block], backwards: bool) -> list[tuple[int, int, bool]]:
    """For each block the decided one before (or after) it that is fewest borders away, and of equal ones the closest:
    the number of borders and of blocks between them, and its label."""
    found: list[tuple[int, int, bool]] = []
    # Decided blocks as (depth, least depth passed since, place, label); the last is always the nearest.
    near: list[tuple[int, int, int, bool]] = []
    for at in range(len(blocks) - 1, -1, -1) if backwards else range(len(blocks)):
        block = blocks[at]
        passed = blocks[at + 1].border if backwards and at + 1 < len(blocks) else block.border
        left = []
        while near and near[-1][1] > passed:
            left.append(near.pop())
        if left:
            depth, _, place, label = min(left, key=lambda x: x[0])
            if not near or depth - 2 * passed <= near[-1][0] - 2 * near[-1][1]:
                near.append((depth, passed, place, label))
        if near:
            depth, border, place, label = near[-1]
            found.append((depth + block.depth - 2 * border, abs(at - place), label))
        else:
            found.append((1 << 30, 0, False))
        if block.label is not None:
            near.append((block.depth, block.depth, at, block.label))
    return found[::-1] if backwards else found


def main_text(page: str, stop_words: frozenset[str] = STOP_WORDS) -> str:
    """The article's blocks in page order, joined by empty lines."""
    blocks = read_blocks(page)
    decide(blocks, stop_words)
    before, after = nearest(blocks, False), nearest(blocks, True)
    labels = [min(b, a)[2] if block.label is None else block.label for block, b, a in zip(blocks, before, after)]
    return "\n\n".join(block.text for block, label in zip(blocks, labels) if label and block.text)


def with_main_text(pages: DataFrame, page: str = "html", stop_words: frozenset[str] = STOP_WORDS) -> DataFrame:
    """Replace the page source by `text`, its article (a column of that name is replaced too).

    Every row stays, with all its other columns; null and empty pages, and those
    without an article, have an empty text."""
    kept = [name for name in pages.columns if name not in (page, "text")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(source.as_py() or "", stop_words) for source in batch[page]], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in kept), texts], [*kept, "text"])

    schema = pages.select(*kept, F.lit("").alias("text")).schema
    return pages.select(*kept, page).mapInArrow(extract, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return with_main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
