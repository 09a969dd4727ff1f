"""Extract the main text of web pages with boosted trees over the nodes of the page."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelens.llm.boosted_trees import BoostedTrees
from probelens.llm.page_samples import sample_pages
from probelens.llm.storage import send_package

TRAINING_PAGES = 500
#: Pages are judged together up to about so many characters.
TOGETHER = 500_000
#: Attribute words that at least so many nodes of the training pages have become features.
LEAST_TOKEN_COUNT = 15

# Quotes count only right after "=", and a tag without an end reaches to the end of the page. No character is
# read twice, however many quotes or brackets stay open.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)(
                        (?:[^>=]++|=(?:\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)))?+)*+)(?:>|\Z)""",
                    re.DOTALL | re.VERBOSE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose content is never shown as text. All that a head may hold is here or in ``VOID``, so a
#: head needs no end tag to stay hidden, and the first text or block ends it.
HIDDEN = frozenset("script style title template noscript noframes svg iframe object textarea select".split())
RAW = frozenset("script style title textarea".split())
VOID = frozenset("area base basefont bgsound br col embed hr img input link meta source track wbr".split())
#: Start tags that end an open svg, except in its parts that hold HTML.
ENDS_SVG = frozenset("""b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 hr i img li
                        meta ol p pre ruby s small span strike strong sub sup table tt u ul var""".split())
HOLDS_HTML = frozenset("foreignobject desc title".split())
#: Elements that are part of a line of text. All others start and end a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark
                      q s samp small span strike strong sub sup time tt u var wbr button input img""".split())
TAGS = tuple("""html body main article section div p h1 h2 h3 h4 ul ol li dl dt dd table tr td th
                blockquote pre figure figcaption nav header footer aside form details #text""".split())
#: Elements meant for the main text, and for what surrounds it.
MEANT = (("article", "main"), ("nav", "header", "footer", "aside", "form"))
#: A start tag of the first group ends an open element of the same group.
CLOSES = {"li": ("li",), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
          "dt": ("dt", "dd"), "dd": ("dt", "dd")}


@dataclass
class Node:
    """A block of a page: an element, or loose text between other blocks."""

    tag: str
    parent: int
    depth: int
    names: list[str] = field(default_factory=list)
    text: list[str] = field(default_factory=list)
    marked: bool = False
    links: int = 0
    children: int = 0


def parse(page: str) -> list[Node]:
    """The blocks of a page in order, parents before children.

    Unclosed and wrongly nested tags are tolerated. Inline elements join the text
    around them. Text beside child blocks becomes a block of its own.
    """
    nodes = [Node("html", -1, 0)]
    stack: list[tuple[str, int]] = [("html", 0)]
    links = 0
    target = 0  # the block that takes text; -1 if none is open since a block ended
    place, hidden, inner = 0, "", ""  # inner: the part with HTML of a hidden svg

    def put(text: str) -> None:
        nonlocal target
        if not text.strip():
            if text and target >= 0 and nodes[target].text:
                nodes[target].text.append(" ")
            return
        block = stack[-1][1]
        if (target < 0 or target != block and nodes[target].parent != block
                or nodes[block].children and target == block):
            nodes[block].children += 1
            nodes.append(Node("#text", block, nodes[block].depth + 1))
            target = len(nodes) - 1
        nodes[target].text.append(text)
        if links:
            nodes[target].links += len(text)

    def close(tags: tuple[str, ...], barrier: tuple[str, ...] = ()) -> None:
        nonlocal links, target
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in tags:
                for tag, _ in stack[i:]:
                    links -= tag == "a"
                block = stack[-1][1]
                del stack[i:]
                if block != stack[-1][1]:
                    target = -1
                return
            if stack[i][0] in barrier:
                return

    while match := _TOKEN.search(page, place):
        before, place = page[place:match.start()], match.end()
        tag = (match[2] or "").lower()
        if hidden:
            if match[1]:
                if tag == hidden:
                    hidden = ""
                elif tag == inner:
                    inner = ""
                continue
            if hidden != "svg" or inner or tag not in ENDS_SVG:
                if hidden == "svg" and not inner and tag in HOLDS_HTML and not match[3].endswith("/"):
                    inner = tag
                continue
            hidden = before = ""
        if before:
            put(before)
        if not tag or tag == "head":
            continue
        if match[1]:
            if tag not in VOID:
                close((tag,))
            continue
        if tag in VOID:
            put(" ")
            if tag == "hr":
                target = -1
            continue
        if tag in RAW:
            end = re.compile(f"</{tag}[^>]*+(?:>|\\Z)", re.IGNORECASE).search(page, place)
            place = end.end() if end else len(page)
            continue
        if tag in HIDDEN:
            if tag != "svg" or not match[3].endswith("/"):
                hidden, inner = tag, ""
            continue
        if tag in INLINE:
            stack.append((tag, stack[-1][1]))
            links += tag == "a"
            continue
        if tag in CLOSES:
            close(CLOSES[tag], ("ul", "ol", "table", "dl"))
        else:
            close(("p",), ("div", "section", "article", "td", "li", "body"))
        if tag == "html":
            nodes[0].marked |= "data-main" in match[3]
            continue
        parent = stack[-1][1]
        nodes[parent].children += 1
        names = [w.lower() for n in _NAMES.findall(match[3]) for w in _WORD.findall(n)] if match[3] else []
        nodes.append(Node(tag, parent, nodes[parent].depth + 1, names, marked="data-main" in match[3]))
        target = len(nodes) - 1
        stack.append((tag, target))
    if not hidden and place < len(page):
        put(page[place:])
    return nodes


def features(nodes: list[Node], tokens: dict[str, int]) -> np.ndarray:
    """Numbers that describe each block by itself, its subtree, ancestors and siblings."""
    count = len(nodes)
    parent = np.array([n.parent for n in nodes])
    chars = np.array([sum(map(len, n.text)) for n in nodes], float)
    stops = np.array([sum(t.count(".") + t.count(",") for t in n.text) for n in nodes], float)
    links = np.array([n.links for n in nodes], float)
    sums = np.stack([chars, links, stops, np.ones(count)], 1)
    for i in range(count - 1, 0, -1):
        sums[parent[i]] += sums[i]
    whole = sums[0, 0] + 1
    before = np.cumsum(chars) - chars
    up = np.maximum(parent, 0)
    tag = np.array([TAGS.index(n.tag) if n.tag in TAGS else len(TAGS) for n in nodes])
    children = np.array([n.children for n in nodes], float)
    own = np.zeros((count, len(TAGS) + 1), np.float32)
    own[np.arange(count), tag] = 1
    named = np.zeros((count, len(tokens)), np.float32)
    above = np.zeros((count, len(tokens) + len(TAGS) + 1), np.float32)
    for i, node in enumerate(nodes):
        for name in node.names:
            if name in tokens:
                named[i, tokens[name]] = 1
        if i:
            above[i] = above[parent[i]]
            above[i, :len(tokens)] += named[parent[i]]
            above[i, len(tokens) + tag[parent[i]]] += 1
    density = sums[:, 1] / (sums[:, 0] + 1)
    lineage = own + above[:, len(tokens):]
    meant = np.stack([lineage[:, [TAGS.index(t) for t in tags]].sum(1) for tags in MEANT], 1)
    numbers = np.stack([
        sums[:, 0], density, sums[:, 2] / (sums[:, 0] + 1), sums[:, 0] / sums[:, 3], sums[:, 3],
        np.array([n.depth for n in nodes]), children, children[up], before / whole,
        sums[:, 0] / whole, sums[up, 0] / whole, sums[:, 0] / (sums[up, 0] + 1), density[up]], 1)
    return np.hstack([numbers.astype(np.float32), meant, own, named, above[:, :len(tokens)]])


class MainTextModel:
    """Tells which blocks of a page hold main text."""

    def __init__(self, pages: int = TRAINING_PAGES):
        parsed = [parse(p) for p in sample_pages(pages)]
        counts = Counter(w for nodes in parsed for n in nodes for w in set(n.names))
        common = sorted(w for w, c in counts.items() if c >= LEAST_TOKEN_COUNT)
        self.tokens = {w: i for i, w in enumerate(common)}
        labels = [n.marked or n.tag == "#text" and nodes[n.parent].marked and n.parent > 1
                  for nodes in parsed for n in nodes]
        self.trees = BoostedTrees().fit(
            np.vstack([features(nodes, self.tokens) for nodes in parsed]), np.array(labels, float))

    def extract(self, pages: list[str | None]) -> list[str]:
        """The main text of each page, one line per block; empty if there is none.

        The trees judge the blocks of all given pages together.
        """
        parsed = [parse(page or "") for page in pages]
        odds = self.trees.log_odds(np.vstack([features(nodes, self.tokens) for nodes in parsed]))
        ends = np.cumsum([len(nodes) for nodes in parsed])
        return [self._text(nodes, own)
                for nodes, own in zip(parsed, np.split(odds, ends[:-1]), strict=True)]

    def _text(self, nodes: list[Node], odds: np.ndarray) -> str:
        keep = self._decode(nodes, odds)
        blocks = (" ".join(html.unescape("".join(n.text)).split())
                  for n, kept in zip(nodes, keep, strict=True) if kept and n.text)
        return "\n".join(filter(None, blocks))

    @staticmethod
    def _decode(nodes: list[Node], odds: np.ndarray) -> list[bool]:
        """The most likely choice in which no kept block lies in a dropped one.

        From the leaves up, ``gain`` is what keeping a block and the best of its
        subtree adds over dropping all of it; from the root down, blocks with a
        gain are kept as long as their parent is.
        """
        gain = odds.tolist()
        for i in range(len(nodes) - 1, 0, -1):
            gain[nodes[i].parent] += max(gain[i], 0.0)
        keep = [gain[0] > 0]
        for i in range(1, len(nodes)):
            keep.append(keep[nodes[i].parent] and gain[i] > 0)
        return keep


def with_main_text(pages: DataFrame, model: MainTextModel | None = None) -> DataFrame:
    """Add ``main_text`` to pages with ``html``, replacing a column of that name.

    It holds the article's blocks in page order, one per line, with character
    references decoded and white space reduced to single spaces. Null or empty html and
    pages without an article give an empty text. Pages of any length are read whole; repeated rows are
    read each, and an empty table stays empty.
    """
    send_package(pages.sparkSession)
    model = model or MainTextModel()

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts: list[str] = []
            part: list[str | None] = []
            length = 0
            for page in batch:
                part.append(page.as_py())
                length += len(part[-1] or "")
                if length >= TOGETHER:
                    texts += model.extract(part)
                    part, length = [], 0
            yield pa.array(texts + (model.extract(part) if part else []), pa.string())

    return pages.withColumn("main_text", extract.asNondeterministic()(F.col("html")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return with_main_text(pages).select("page_id", "url", F.col("main_text").alias("text"),
                                        F.char_length("main_text").cast("long").alias("n_chars"))
