"""The main text of web pages, by comparing each page with its neighbours on the same host.

Pages are parsed into lines, sorted by host and path, and aligned with the pages before and after them.
Lines that most of these have in the same order are the site's template and are deleted; what only a few
share is text that was copied, and stays. Markup helps where there is some: elements that are never main
text go at once, and if a page marks its article, just that is kept, without what every neighbour repeats in it.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text_arrays import runs

#: A value in quotes may hold angle brackets; a quote elsewhere is an ordinary character. Nothing is read twice.
_ATTRIBUTES = r"""(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^<>])*+"""
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe|select)\b" + _ATTRIBUTES + r">.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/<>]*+)(" + _ATTRIBUTES + r")>|<[!?][^<>]*+>|</?[a-zA-Z!?][^<>]*+\Z",
    re.S | re.I,
)
_LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Host and path of a URL.
_ADDRESS = r"\A(?:[a-zA-Z][\w+.-]*:)?(?://)?([^/?#]*)([^?#]*)"
#: Elements that never hold main text, and words in class, id or role that say the same of others.
ASIDE_ELEMENTS = {"nav", "footer", "aside", "form", "button", "menu", "dialog", "head"}
ASIDE_LABELS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments contentinfo cookie cookies dialog disqus "
    "footer menu nav navbar navigation newsletter notice popup promo promotion related search share sidebar social sponsor "
    "sponsored subscribe toolbar widget".split()
)
#: Words that only say what a labelled element looks like or where it stands, as in related-articles or search-box.
FRAME_WORDS = set(
    "area articles bar block body bottom box buttons column container content footer form global group header inner item items left "
    "link links list main message module outer page panel pages posts primary region right row secondary section site slot top wrap wrapper".split()
)
ARTICLE_ELEMENTS = {"article", "main"}
INLINE_ELEMENTS = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID_ELEMENTS = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose end tag may be left out: a start tag of the first kind ends the nearest open element of the
#: second, unless one of the third lies between. Paragraphs end at any block.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}

#: Different pages on each side that a page is compared with. Pages with equal lines count once.
NEIGHBOURS = 3


class Line(NamedTuple):
    text: str
    in_article: bool


class _OpenElements:
    """The elements that are open at some place of a page, the outermost first."""

    def __init__(self) -> None:
        self.names: list[str] = []
        self.counts: Counter[str] = Counter()

    def start(self, name: str) -> None:
        if name not in INLINE_ELEMENTS and self.counts["p"]:
            self._end_nearest({"p"}, lambda other: other not in INLINE_ELEMENTS)
        if name in IMPLIED_ENDS:
            ended, beyond = IMPLIED_ENDS[name]
            if any(self.counts[other] for other in ended):
                self._end_nearest(ended, beyond.__contains__)
        self.names.append(name)
        self.counts[name] += 1

    def end(self, name: str) -> None:
        """End an open element and all inside it; an end tag without a start means nothing."""
        if self.counts[name]:
            self._end_nearest({name}, lambda other: False)

    def _end_nearest(self, ended: set[str], stops: Callable[[str], bool]) -> None:
        at = len(self.names) - 1
        while at >= 0 and self.names[at] not in ended:
            if stops(self.names[at]):
                return
            at -= 1
        if at >= 0:
            for name in self.names[at:]:
                self.counts[name] -= 1
            del self.names[at:]


def page_lines(page: str | None) -> list[Line]:
    """The text blocks of a page in order, without those that markup rules out."""
    page = page or ""
    lines: list[Line] = []
    parts: list[str] = []
    open_, end = _OpenElements(), 0
    skipped = None  # number of elements around the one that is being skipped

    def close(in_article: bool) -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            lines.append(Line(text, in_article))
        parts.clear()

    for tag in _TAG.finditer(page):
        if skipped is None:
            parts.append(page[end : tag.start()])
        end = tag.end()
        if not tag[3]:
            continue
        name, in_article = tag[3].lower(), bool(open_.counts["article"] or open_.counts["main"])
        if skipped is None and name not in INLINE_ELEMENTS:
            close(in_article)
        if tag[2]:
            open_.end(name)
        elif name not in VOID_ELEMENTS:
            open_.start(name)
        if skipped is not None and len(open_.names) <= skipped + (not tag[2] and name not in VOID_ELEMENTS):
            skipped = None  # this tag ended the skipped element, if only by beginning the next one
        if skipped is None and not tag[2] and name not in VOID_ELEMENTS and name not in {"html", "body", *ARTICLE_ELEMENTS}:
            if name in ASIDE_ELEMENTS or (name == "header" and not in_article) or _labelled_aside(tag[4]):
                close(in_article)
                skipped = len(open_.names) - 1
    if skipped is None:
        parts.append(page[end:])
        close(bool(open_.counts["article"] or open_.counts["main"]))
    return lines


def _labelled_aside(attributes: str) -> bool:
    """Whether a label names an aside and nothing else: search-box does, search-results-study doesn't."""
    if "=" not in attributes:
        return False
    labels = " ".join("".join(x) for x in _LABELS.findall(attributes)).lower().split()
    words = [set(re.split(r"[_-]+", label)) - {""} for label in labels]
    return any(w & ASIDE_LABELS and w <= ASIDE_LABELS | FRAME_WORDS for w in words)


def shared_lines(lines: list[str], other: list[str]) -> set[int]:
    """Numbers of the lines that a longest common subsequence with the other page has.

    Where a page repeats a line, its n-th occurrence is aligned with the other's n-th. Every line
    then matches one at most, and the subsequence is a longest rising run of matches.
    """
    places = {key: i for i, key in enumerate(_numbered(other))}
    matches = [(i, places[key]) for i, key in enumerate(_numbered(lines)) if key in places]
    tails: list[int] = []
    last: list[int] = []
    before: list[int] = []
    for n, (_, place) in enumerate(matches):
        at = bisect_left(tails, place)
        before.append(last[at - 1] if at else -1)
        tails[at : at + 1], last[at : at + 1] = [place], [n]
    shared, n = set(), last[-1] if last else -1
    while n >= 0:
        shared.add(matches[n][0])
        n = before[n]
    return shared


def _numbered(lines: list[str]) -> Iterator[tuple[str, int]]:
    seen: dict[str, int] = defaultdict(int)
    for line in lines:
        seen[line] += 1
        yield line, seen[line]


def main_text(lines: list[Line], neighbours: list[list[Line]]) -> str:
    """A page's own text, with the lines of different pages of its site to tell the template by.

    In a marked article, a line is the template's only if NEIGHBOURS pages or more share it and none lacks it, and
    if such lines are the lesser part; else the pages are copies of one article. If the page has more text of
    its own outside, the mark is on something else, such as a link to another article, and is ignored.
    """
    texts = [line.text for line in lines]
    votes = Counter(i for other in neighbours for i in shared_lines(texts, [line.text for line in other]))
    own = [i for i in range(len(lines)) if 2 * votes[i] <= len(neighbours)]
    marked = [i for i, line in enumerate(lines) if line.in_article]
    kept = [i for i in marked if len(neighbours) < NEIGHBOURS or votes[i] < len(neighbours)]

    def size(chosen: list[int]) -> int:
        return sum(len(texts[i]) for i in chosen)

    if marked and (not neighbours or size([i for i in own if not lines[i].in_article]) <= size(kept)):
        own = kept if 2 * size(kept) > size(marked) else marked
    return " ".join(texts[i] for i in own)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Each page's page_id, url, text (empty if none) and n_chars. Other columns are left out.

    Pages are sorted by host, path and id across the cluster, so a host with very many pages
    is shared out. Where a host's pages continue in the next partition, the pages at the edge have
    fewer neighbours. A page without different ones on its host keeps all lines that markup allows. A null
    html is empty, and rows with a null url are one host.
    """
    address = [F.regexp_extract(F.coalesce("url", F.lit("")), _ADDRESS, i) for i in (1, 2)]
    rows = pages.select(F.col("page_id").cast("long"), "url", "html", F.lower(address[0]).alias("host"), address[1].alias("path"))
    order = ["host", "path", "page_id"]
    # Pages are parsed after they are dealt out, since finding the ranges reads all rows once more.
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.mapInArrow(_compared, "page_id long, url string, text string, n_chars long")


class Group(NamedTuple):
    """Pages in a row with equal lines."""

    host: str
    lines: list[Line]
    pages: list[tuple[int, str]]


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page waits until enough different ones have followed it, or its host ends."""
    near: list[Group] = []
    waiting = 0  # groups at the end of near that are not compared yet
    for batch in batches:
        for run in runs(batch, "html"):
            done = []
            for page in run.to_pylist():
                lines = page_lines(page["html"])
                if near and near[-1].host != page["host"]:
                    done += _with_texts(near, waiting, waiting)
                    near, waiting = [], 0
                if near and near[-1].lines == lines:
                    near[-1].pages.append((page["page_id"], page["url"]))
                    continue
                near.append(Group(page["host"], lines, [(page["page_id"], page["url"])]))
                waiting += 1
                if waiting > NEIGHBOURS + 1:
                    done += _with_texts(near, waiting, 1)
                    waiting -= 1
                    near = near[-waiting - NEIGHBOURS :]
            yield _texts(done)
    yield _texts(_with_texts(near, waiting, waiting))


def _with_texts(near: list[Group], waiting: int, count: int) -> Iterator[tuple[int, str, str]]:
    """The first so many of the waiting groups' pages, with their texts."""
    for at in range(len(near) - waiting, len(near) - waiting + count):
        around = near[max(0, at - NEIGHBOURS) : at + NEIGHBOURS + 1]
        text = main_text(near[at].lines, [g.lines for g in around if g.lines != near[at].lines])
        yield from ((page_id, url, text) for page_id, url in near[at].pages)


def _texts(rows: list[tuple[int, str, str]]) -> pa.RecordBatch:
    ids, urls, texts = zip(*rows, strict=True) if rows else ((), (), ())
    arrays = [pa.array(ids, pa.int64()), pa.array(urls, pa.string()), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
    return pa.RecordBatch.from_arrays(arrays, ["page_id", "url", "text", "n_chars"])
