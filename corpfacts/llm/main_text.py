"""Main text of web pages: minimum-cut labelling of text blocks.

A page is cut into blocks of text at its block-level tags.  Hand-set evidence (enclosing
elements, class names, links, length) gives each block a cost for being called content
and one for being called boilerplate; they are its capacities to the two terminals of a
network.  Neighbouring blocks, and consecutive ones of the same parent element, are joined
by edges, so that a block in doubt follows its surroundings.  The minimum cut is the
cheapest labelling of the page.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpfacts.llm.jobs import map_batches, small_batches

INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label "
             "mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr "
             "math mfrac mi mn mo mover mroot mrow ms mspace msqrt mstyle msub msubsup msup mtext munder "
             "munderover semantics".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("annotation audio button canvas datalist head iframe noscript object option script select "
             "style svg template textarea title video".split())
BOILERPLATE = set("aside dialog footer menu nav".split())
CONTENT = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
ROLES = set("alert alertdialog banner complementary contentinfo dialog menu menubar navigation search "
            "toolbar".split())
# Words in a class or id that name parts around an article.
NAMES = set("ad ads adsense advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
            "consent cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation "
            "newsletter notice notices pager pagination popup promo promoted promotion recommended related "
            "replies reply share sharing sidebar signup social sponsor sponsored subscribe "
            "subscription toolbar widget".split())
# Those of them that name parts after an article, which can be longer than it.
FOLLOWING = set("comment comments disqus recommended related replies reply".split())
# With one of these in the same name ("has-comments", "related-story-text") they tell something
# about an article and do not name a part after it.
ABOUT_ARTICLE = set("allowed article closed disabled enabled has no open story with without".split())
# An open element of the first kind ends when one of the second kind begins.
CLOSED_BY = {"p": set("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 "
                      "h5 h6 header hr main menu nav ol p pre section table ul".split()),
             "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}, "tr": {"tr"}}
SCOPES = {"ul", "ol", "dl", "table", "div", "article", "section", "main", "body"}
NEIGHBOUR_EDGE = 0.8
SIBLING_EDGE = 0.8
# Outweighs all that can speak for a block.
OUTSIDE_COST = 20.0
# A little more than speaks for a long paragraph of an article, so that its neighbours decide.
NAMED_COST = 9.5
LONG_TEXT = 160
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Named(NamedTuple):
    """An element that is a form or has words of ``NAMES`` in its class or id."""
    parent: int  # place of the next such element around it
    words: frozenset[str]
    start: int   # number of blocks before it


class Element(NamedTuple):
    tag: str
    number: int
    unseen: bool
    outside: bool  # in a part around the article, by its tag or role
    inside: bool   # in an article
    link: bool
    named: int     # place of the innermost named element, 0 for none


class Block(NamedTuple):
    text: str
    linked: int
    parent: int
    element: Element


class Blocks(HTMLParser):
    """Text blocks of one page, in page order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[Block] = []
        self.open = [Element("", 0, False, False, False, False, 0)]
        self.named = [Named(0, frozenset(), 0)]
        self.count = 0
        self.parts: list[str] = []
        self.linked = 0

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            holder = next(at for at in range(len(self.open) - 1, -1, -1)
                          if self.open[at].tag not in INLINE)
            self.found.append(Block(text, self.linked, self.open[max(holder - 1, 0)].number,
                                    self.open[holder]))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE:
            self._end_block()
            self._close_implied(tag)
        if tag in VOID:
            return
        self.count += 1
        self.open.append(self._element(tag, dict(attrs)))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def _close_implied(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            held = self.open[at].tag
            if tag in CLOSED_BY.get(held, ()):
                # Inline elements that began outside stay open, as browsers keep them.
                del self.open[at:]
                return
            if held in SCOPES:
                return

    def _element(self, tag: str, attrs: dict[str, str | None]) -> Element:
        above = self.open[-1]
        names = set()
        for name in f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split():
            words = {word.lower() for word in WORDS.findall(name)}
            names |= words - FOLLOWING if words & ABOUT_ARTICLE else words
        role = (attrs.get("role") or "").lower()
        around = tag in CONTENT or tag in ("html", "body")
        words = frozenset() if around else frozenset(names & NAMES | {"form"} & {tag, role})
        hidden = ("hidden" in attrs or (attrs.get("aria-hidden") or "").lower() == "true"
                  or "display:none" in (attrs.get("style") or "").replace(" ", "").lower())
        outside = (above.outside or tag in BOILERPLATE or role in ROLES and not around
                   or tag == "header" and not above.inside)
        if words:
            self.named.append(Named(above.named, words, len(self.found)))
        return Element(tag, self.count, above.unseen or tag in UNSEEN or hidden, outside,
                       above.inside or tag in CONTENT, above.link or tag == "a",
                       len(self.named) - 1 if words else above.named)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                del self.open[at:]
                return
            if tag in INLINE and self.open[at].tag not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1].unseen:
            self.parts.append(data)
            if self.open[-1].link:
                self.linked += len(data.strip())

    def close(self) -> None:
        super().close()
        self._end_block()


def costs(blocks: list[Block], named: list[Named]) -> list[float]:
    """What speaks against each block because of the elements around it.

    Names and forms also occur around whole articles ("has-sidebar") or around each of their
    paragraphs ("widget").  An element that holds most of the article therefore does not
    count, nor does a word if the elements it names do so together.
    """
    prose = [0 if block.element.outside else max(0, len(block.text) - block.linked) for block in blocks]
    before, following = [0, *accumulate(prose)], [False] * len(named)
    for at, (parent, words, start) in enumerate(named):
        following[at] = following[parent] or before[start] >= LONG_TEXT and not words.isdisjoint(FOLLOWING)
    prose = [0 if following[block.element.named] else size for size, block in zip(prose, blocks)]
    if any(size and block.element.inside for size, block in zip(prose, blocks)):
        prose = [size * block.element.inside for size, block in zip(prose, blocks)]

    most, held = sum(prose) / 2, [0] * len(named)
    for block, size in zip(blocks, prose):
        held[block.element.named] += size
    for at in range(len(named) - 1, 0, -1):
        held[named[at].parent] += held[at]
    names = [frozenset()] * len(named)
    for at, (parent, words, _) in enumerate(named):
        names[at] = names[parent] | words if held[at] <= most else names[parent]
    together = Counter()
    for block, size in zip(blocks, prose):
        together.update(dict.fromkeys(names[block.element.named], size))
    return [OUTSIDE_COST if block.element.outside or following[block.element.named]
            else NAMED_COST if any(together[word] <= most for word in names[block.element.named])
            else 0.0 for block in blocks]


def evidence(block: Block) -> float:
    """How much speaks for content in a block itself: log-odds from hand-set weights."""
    linked = min(1.0, block.linked / len(block.text))
    score = min(2.0, 2 * len(block.text) / LONG_TEXT) - 3 * linked
    if block.element.tag in HEADINGS or block.element.tag == "p":
        score += 1
    return score + 6 * block.element.inside


def minimum_cut(gains: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Nodes on the source side of a minimum cut.

    Each node's terminal capacities are log(1 + exp(±gain)); only their difference, the
    gain, matters.  Flow goes from nodes with a gain to nodes with a loss, along shortest
    paths of free edges (Dinic's phases).
    """
    size = len(gains)
    source, sink = size, size + 1
    to: list[int] = []
    free: list[float] = []
    out: list[list[int]] = [[] for _ in range(size + 2)]

    def connect(first: int, second: int, there: float, back: float) -> None:
        for start, end, capacity in ((first, second, there), (second, first, back)):
            out[start].append(len(to))
            to.append(end)
            free.append(capacity)

    for node, gain in enumerate(gains):
        content, boilerplate = math.log1p(math.exp(min(gain, 30))), math.log1p(math.exp(min(-gain, 30)))
        if content > boilerplate:
            connect(source, node, content - boilerplate, 0)
        elif boilerplate > content:
            connect(node, sink, boilerplate - content, 0)
    for first, second, weight in edges:
        connect(first, second, weight, weight)

    while True:
        level = [-1] * (size + 2)
        level[source], waiting = 0, deque([source])
        while waiting:
            node = waiting.popleft()
            for edge in out[node]:
                if free[edge] > 1e-9 and level[to[edge]] < 0:
                    level[to[edge]] = level[node] + 1
                    waiting.append(to[edge])
        if level[sink] < 0:
            return [level[node] >= 0 for node in range(size)]
        at, path, node = [0] * (size + 2), [], source
        while True:
            if node == sink:
                flow = min(free[edge] for edge in path)
                for edge in path:
                    free[edge] -= flow
                    free[edge ^ 1] += flow
                full = next(step for step, edge in enumerate(path) if free[edge] <= 1e-9)
                node = to[path[full] ^ 1]
                del path[full:]
            while at[node] < len(out[node]):
                edge = out[node][at[node]]
                if free[edge] > 1e-9 and level[to[edge]] == level[node] + 1:
                    break
                at[node] += 1
            if at[node] < len(out[node]):
                path.append(out[node][at[node]])
                node = to[path[-1]]
            elif path:
                node = to[path.pop() ^ 1]
                at[node] += 1
            else:
                break


def main_text(html: str | None) -> str:
    """The blocks labelled as content, one per line; empty for a null or empty page."""
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    blocks, edges, last = parser.found, [], {}
    for at, block in enumerate(blocks):
        if at:
            edges.append((at - 1, at, NEIGHBOUR_EDGE))
        if block.parent in last:
            edges.append((last[block.parent], at, SIBLING_EDGE))
        last[block.parent] = at
    content = minimum_cut([evidence(block) - cost for block, cost in zip(blocks, costs(blocks, parser.named))], edges)
    return "\n".join(block.text for block, kept in zip(blocks, content) if kept)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        texts = [main_text(html.as_py()) for html in batch.column(2)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                         ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html).

    Null, empty and blank pages give an empty text; repeated rows and null ids stay.
    Other columns are not read.
    """
    return map_batches(pages.select(F.col("page_id").cast("long"), "url", "html"), _extract,
                       "page_id long, url string, text string")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every stored page and its length in characters."""
    found = extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
