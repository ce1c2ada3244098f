"""Main text of web pages by tag-path ratios.

A page is read as blocks of text, each with the path of tags from the root to the element that
holds it.  Blocks on one path are judged together: how much text and how much punctuation they
hold on average.  These ratios are smoothed over paths that follow each other in the page, fused
with the ratio of the container around the path, and paths above a share of the best are content.
Where the page marks articles, each is the container of all its paths and rated by its best one, so that
its short list items and table cells stay, and text outside them has no container to speak for it.
Elements whose tag never holds the article are left out beforehand.  A class, id or role that names
such a part only counts where the element holds no more than half of the article's text, as the same
words also name layouts around it.
"""

from __future__ import annotations

import html
import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A path is content if its score is at least this share of the page's best.
THRESHOLD = 0.15

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*)|<[!?][^<>]*>", re.S)
#: What may end a tag, or start a value in which ">" does not.
_IN_TAG = re.compile(r"""=\s*(["'])|[<>]""")
_PUNCTUATION = re.compile(r"[.,;:!?…。、，！？]")
_LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORDS = re.compile(r"[a-z]+")

_RAW = frozenset("script style noscript template iframe textarea title svg object math".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_APART = frozenset("nav header footer aside button select dialog menu head".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_APART_LABELS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header login
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related search share sharing sidebar signup social
    sponsor sponsored subscribe toolbar widget""".split()
)
_ARTICLE = frozenset(["article", "main"])
#: An opening tag on the left ends open elements on the right, up to the nearest list or table around them.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SCOPES = frozenset("ul ol dl table select".split())


class Block(NamedTuple):
    #: The tag path's number; 0 is the page itself.
    path: int
    text: str
    #: The innermost marked article around the text; 0 for none.
    article: int = 0


class _Open(NamedTuple):
    name: str
    path: int = 0
    apart: bool = False
    #: Numbers of the innermost article and the innermost labelled element around the text; 0 for none.
    article: int = 0
    labelled: int = 0
    link: bool = False


class _Stack:
    """The open elements, with the places of each name, so that deep pages take no longer to search."""

    def __init__(self) -> None:
        self.elements: list[_Open] = []
        self._places: defaultdict[str, list[int]] = defaultdict(list)
        self._scopes: list[int] = []

    def push(self, element: _Open) -> None:
        self._places[element.name].append(len(self.elements))
        if element.name in _SCOPES:
            self._scopes.append(len(self.elements))
        self.elements.append(element)

    def cut(self, depth: int) -> bool:
        """Close all elements from ``depth`` on; whether one of them was a block."""
        block = False
        while len(self.elements) > depth:
            name = self.elements.pop().name
            self._places[name].pop()
            if name in _SCOPES:
                self._scopes.pop()
            block |= name not in _INLINE
        return block

    def last(self, name: str) -> int | None:
        return self._places[name][-1] if self._places[name] else None

    def ended_by(self, name: str) -> int | None:
        """The outermost element that an opening tag ends, up to the nearest list or table."""
        scope = self._scopes[-1] + 1 if self._scopes else 0
        after = ((places, bisect_left(places, scope)) for places in (self._places[n] for n in _ENDS.get(name, {"p"})))
        return min((places[k] for places, k in after if k < len(places)), default=None)


def _tag_end(page: str, at: int, last_quotes: dict[str, int]) -> int | None:
    """Where a tag's attributes end, quoted values of any length included; None if it is no whole tag."""
    while found := _IN_TAG.search(page, at):
        quote = found[1]
        if not quote:
            return found.end() if found[0] == ">" else None
        at = found.end()
        if at <= last_quotes[quote]:
            at = page.index(quote, at) + 1
    return None


class _Labelled(NamedTuple):
    """An element whose labels say that it may not belong to the article."""

    around: int
    kind: tuple[str, frozenset[str]]


def _kept(labelled: list[_Labelled], chars: Counter[tuple[int, int]], headlines: set[int]) -> list[bool]:
    """Whether each labelled element's text stays; ``chars`` counts text outside links by article and element.

    What holds most of the largest article, or of the page where none is marked, is its layout, and so are
    elements of the same kind.  A header with the headline stays too.
    """
    by_article: Counter[int] = Counter()
    for (article, _), n in chars.items():
        by_article[article] += n
    largest = max((a for a in by_article if a and by_article[a]), key=lambda a: by_article[a], default=0)
    held = [chars[largest, k] for k in range(len(labelled))]
    for k in range(len(labelled) - 1, 0, -1):  # elements come after those around them
        held[labelled[k].around] += held[k]
        if k in headlines:
            headlines.add(labelled[k].around)
    layouts = {e.kind for e, n in zip(labelled, held, strict=True) if 2 * n > by_article[largest]}
    kept = [True]
    for k, (around, kind) in enumerate(labelled[1:], 1):
        headline = k in headlines and kind[1] & _APART_LABELS == {"header"}
        kept.append(kept[around] and (kind in layouts or headline))
    return kept


def text_blocks(page: str) -> tuple[list[Block], list[int]]:
    """The page's text outside elements set apart, block by block, and the path around each tag path."""
    found: list[tuple[int, int, list[tuple[int, str]]]] = []
    parts: list[tuple[int, str]] = []  # each with its labelled element
    page_itself = _Open("")
    stack = _Stack()
    paths: dict[tuple[int, str], int] = {}
    around_path = [0]
    articles = 0
    labelled = [_Labelled(0, ("", frozenset()))]
    chars: Counter[tuple[int, int]] = Counter()
    headlines: set[int] = set()
    innermost = lambda: stack.elements[-1] if stack.elements else page_itself

    def add(text: str) -> None:
        around = innermost()
        if text and not around.apart:
            parts.append((around.labelled, text))
            if not around.link:
                chars[around.article, around.labelled] += len(text.strip())

    def end_block(around: _Open) -> None:
        nonlocal parts
        if any(not text.isspace() for _, text in parts):
            found.append((around.path, around.article, parts))
        parts = []

    def close(depth: int) -> None:
        around = innermost()
        if stack.cut(depth):
            end_block(around)

    at = start = 0  # text is added from start, tags are sought from at
    last_quotes = {quote: page.rfind(quote) for quote in "\"'"}
    while tag := _TAG.search(page, at):
        end = _tag_end(page, tag.end(), last_quotes) if tag[2] else tag.end()
        if end is None:
            at = tag.end()
            continue
        add(page[start : tag.start()])
        attributes = page[tag.end() : end - 1]
        at = start = end
        if not tag[2]:
            continue
        name = tag[2].lower()
        if tag[1]:
            if (depth := stack.last(name)) is not None:
                close(depth)
            continue
        closed = attributes.endswith("/")
        if name in _RAW:
            if not closed:
                raw_end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
                at = start = raw_end.end() if raw_end else len(page)
            continue
        if name not in _INLINE and name != "br":
            if (depth := stack.ended_by(name)) is not None:
                close(depth)
            end_block(innermost())
        elif name == "br":
            add(" ")
        if name not in _VOID and not closed:
            around = innermost()
            article, label, path = around.article, around.labelled, around.path
            if name in _ARTICLE:
                articles += 1
                article = articles
            elif name == "h1":
                headlines.add(label)
            if name not in _INLINE:
                path = paths.setdefault((around.path, name), len(around_path))
                if path == len(around_path):
                    around_path.append(around.path)
            apart = around.apart or (name in _APART and not (name == "header" and article))  # an article's own header holds its headline
            if not apart and (words := _part_words(name, attributes, article > 0)) is not None:
                labelled.append(_Labelled(label, (name, words)))
                label = len(labelled) - 1
            stack.push(_Open(name, path, apart, article, label, around.link or name == "a"))
    add(page[start:])
    end_block(innermost())
    kept = _kept(labelled, chars, headlines)
    texts = ((path, " ".join(html.unescape("".join(text for k, text in parts if kept[k])).split()), article) for path, article, parts in found)
    return [Block(*block) for block in texts if block[1]], around_path


def _part_words(name: str, attributes: str, in_article: bool) -> frozenset[str] | None:
    """The words of an element's labels if they, or its being a form, say that it may not belong to the article."""
    if name in _ARTICLE or name in _HEADINGS or name in ("html", "body", "header"):
        return None
    words = frozenset(w for value in _LABELS.findall(attributes) for w in _WORDS.findall(value.lower())) if "=" in attributes else frozenset()
    parts = words & _APART_LABELS
    return words if name == "form" or parts - ({"header"} if in_article else set()) else None


def _ratio(texts: list[str]) -> float:
    """How much text and punctuation some blocks hold on average."""
    marks = sum(len(_PUNCTUATION.findall(text)) for text in texts)
    return math.log1p(sum(map(len, texts)) / len(texts)) * (1 + math.log1p(marks / len(texts)))


def path_scores(blocks: list[Block], around_path: list[int]) -> dict[tuple[int, int], float]:
    """Score of each path in each article, from its own ratio, its neighbours' and its container's."""
    by_path: defaultdict[tuple[int, int], list[str]] = defaultdict(list)
    by_container: defaultdict[tuple[int, int], list[str]] = defaultdict(list)
    for path, text, article in blocks:
        by_path[article, path].append(text)
        by_container[article, around_path[path]].append(text)
    ratio = {key: _ratio(texts) for key, texts in by_path.items()}
    container = {key: _ratio(texts) for key, texts in by_container.items()}
    best: defaultdict[int, float] = defaultdict(float)
    for (article, _), value in ratio.items():
        best[article] = max(best[article], value)
    marked = any(best_of for article, best_of in best.items() if article)
    paths, scores = list(ratio), {}
    for k, (article, path) in enumerate(paths):
        if marked and not article:
            scores[article, path] = 0.0
            continue
        near = [ratio[a, p] for a, p in paths[max(0, k - 1) : k + 2] if a == article and around_path[p] == around_path[path]]
        scores[article, path] = (sum(near) / len(near) + (best[article] if article else container[article, around_path[path]])) / 2
    return scores


def main_text(page: str | None) -> str:
    """The content blocks of a page in page order, joined by one space; empty for a null page."""
    blocks, around_path = text_blocks(page or "")
    scores = path_scores(blocks, around_path)
    least = THRESHOLD * max(scores.values(), default=0.0)
    return " ".join(text for path, text, article in blocks if scores[article, path] and scores[article, path] >= least)


def extract_main_text(page: Column) -> Column:
    """:func:`main_text` of an HTML column."""

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return extract(page)
