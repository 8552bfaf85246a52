"""The main text of web pages by the text on their tag paths.

A page is read into blocks of text, each with its path from the root. Text
outside links and punctuation are summed for each path, fused into one score,
smoothed with that of what is around it and compared with the page's best. Short
captions and table cells so count with the article that they are in, and a
teaser beside it with itself only. Elements that say what they are, such as
menus, never take part. Where a name only hints at it, as in "promo-box", or an
element is a form, it stays only if it holds the page's best path.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from math import log1p
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchscope.llm.tables import read_pages, schema_with
from dispatchscope.llm.textarrays import blocks

#: Paths below this share of the page's best score are left out.
LEAST_SCORE = 0.2
#: Scores in forms and in elements whose names hint at something else count this much in the search for the best.
DOUBT = 0.1

_words = lambda text: frozenset(text.split())
#: Elements that never hold main text; a header or footer does if it is the article's own header.
ASIDE = _words("head nav aside footer button select textarea label legend datalist script style noscript template iframe object svg dialog menu")
#: Names in an element's class, id or role that say the same; only whole ones count, as "no-sidebar" is none.
ASIDE_NAMES = _words(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice notices overlay"
    " pager pagination popup promo related reply replies respond search share sharing sidebar signup social sponsor sponsored subscribe"
    " toolbar widget comment-body comment-list comment-respond comments-area cookie-banner cookie-consent cookie-notice main-navigation"
    " post-navigation related-posts share-buttons site-footer site-header widget-area"
)
#: Parts of longer names that hint at the same.
HINTS = _words(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus menu"
    " modal nav navbar newsletter pagination popup promo related share sharing sidebar signup social sponsor sponsored subscribe"
)
#: Names of an article that is one of a list of comments.
COMMENT_NAMES = _words("comment comment-body")
#: Elements whose names for looks say nothing of their content, as those of inline elements.
WHOLE = _words("html body main article h1 h2 h3 h4 h5 h6")
HEADINGS = _words("h1 h2 h3 h4 h5 h6")
INLINE = _words(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp small span strike"
    " strong sub sup time tt u var wbr"
)
VOID = _words("area base br col embed hr img input link meta param source track wbr")
SECTIONS = _words("article main section div td blockquote")
#: An element that begins ends open ones of the first kind, as far as the second.
ENDS = {
    "li": (_words("li"), _words("ul ol menu")),
    "dt": (_words("dt dd"), _words("dl")),
    "dd": (_words("dt dd"), _words("dl")),
    "tr": (_words("tr"), _words("table")),
    "td": (_words("td th"), _words("tr table")),
    "th": (_words("td th"), _words("tr table")),
}
_PARAGRAPH = (_words("p"), SECTIONS | _words("body button li th table"))
_PUNCTUATION = re.compile(r"[.,;:!?…。，、！？؟،]")
_TAG = re.compile(r"<[a-zA-Z/!]")
_JOINTS = re.compile(r"[-_\s]+")


class _Path(NamedTuple):
    """A path from the root. Articles, main elements and doubtful elements each have their own."""

    tag: str
    parent: int
    section: int  # the path of the section around it; if there is none, a section's own, and 0 for others
    marked: int  # the path of the nearest article or main element; 0 if there is none
    doubtful: bool  # whether it begins a form or an element with a hint in its name
    doubted: bool  # whether it lies in one


class _Page(HTMLParser):
    """Gathers blocks of text as (number of the path, text, characters in links).

    Every step takes the same time however deep elements lie in each other.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[int, str, int]] = []
        self.paths = [_Path("", 0, 0, 0, False, False)]  # each after its parent
        self._numbers: dict[tuple[int, str], int] = {}
        self._open: list[tuple[str, bool, int]] = []  # tag, whether it or one around it is no main text, path
        self._at: dict[str, list[int]] = defaultdict(list)  # where the open elements of a tag are in that list
        self._parts: list[str] = []
        self._linked = 0

    def _path(self) -> int:
        return self._open[-1][2] if self._open else 0

    def _end_block(self) -> None:
        if self._parts:
            text = " ".join("".join(self._parts).split())
            if text:
                self.blocks.append((self._path(), text, self._linked))
            self._parts, self._linked = [], 0

    def _close(self, tags: frozenset[str], within: frozenset[str]) -> None:
        """End the last open element of ``tags``, unless one of ``within`` began after it."""
        first = max((self._at[tag][-1] for tag in tags if self._at[tag]), default=-1)
        if first > max((self._at[tag][-1] for tag in within if self._at[tag]), default=-1):
            for tag, _, _ in self._open[first:]:
                self._at[tag].pop()
            del self._open[first:]

    def _begin(self, tag: str, look: str, doubtful: bool) -> int:
        """The number of the path of an element that begins here."""
        parent = self._path()
        marks = tag in ("article", "main")
        key = (parent, f"{tag} {len(self.paths)}" if marks or doubtful else f"{tag} {look}")
        if key not in self._numbers:
            above = self.paths[parent]
            number = self._numbers[key] = len(self.paths)
            if above.tag in SECTIONS or above.doubtful:
                section = parent
            elif above.section == parent:
                section = number if tag in SECTIONS or doubtful else 0
            else:
                section = above.section
            self.paths.append(_Path(tag, parent, section, number if marks else above.marked, doubtful, doubtful or above.doubted))
        return self._numbers[key]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._parts.append(" ")
            return
        if tag not in INLINE:
            self._end_block()
            self._close(*_PARAGRAPH)
            if tag in ENDS:
                self._close(*ENDS[tag])
        if tag in VOID:
            return
        aside = bool(self._open) and self._open[-1][1] or tag in ASIDE or tag == "header" and not self._at["article"]
        doubtful, path = tag == "form", self._path()
        if not aside and attrs:
            names = " ".join(value for name, value in attrs if value and name in ("class", "id", "role")).lower()
            if tag == "article":
                aside = not COMMENT_NAMES.isdisjoint(names.split())
            elif tag not in WHOLE and tag not in INLINE:
                aside = not ASIDE_NAMES.isdisjoint(names.split())
                doubtful = doubtful or not HINTS.isdisjoint(_JOINTS.split(names))
            aside = aside or tag not in ("html", "body") and any(name == "hidden" for name, _ in attrs)
        if tag not in INLINE and not aside:
            look = next((value for name, value in attrs if name == "class" and value), "") if tag not in WHOLE else ""
            path = self._begin(tag, look, doubtful)
        self._at[tag].append(len(self._open))
        self._open.append((tag, aside, path))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        self._close(frozenset((tag,)), frozenset() if tag not in INLINE else SECTIONS)

    def handle_data(self, data: str) -> None:
        if not self._open or not self._open[-1][1]:
            self._parts.append(data)
            if self._at["a"]:
                self._linked += len(data)

    def finish(self) -> tuple[list[_Path], list[tuple[int, str, int]]]:
        self.close()
        self._end_block()
        return self.paths, self.blocks


def _fused(paths: list[_Path], found: list[tuple[int, str, int]]) -> list[float]:
    """The score of each path: its text outside links, more so with punctuation.

    A section's own path also counts the text of which it is the nearest section.
    """
    chars, signs = [0] * len(paths), [0] * len(paths)
    for path, text, linked in found:
        n = len(_PUNCTUATION.findall(text))
        for key in {path, paths[path].section}:
            chars[key] += max(0, len(text) - linked)
            signs[key] += n
    return [c * (1 + log1p(s)) for c, s in zip(chars, signs, strict=True)]


def _smoothed(paths: list[_Path], fused: list[float], best: int) -> list[float]:
    """The mean of each path's score and the best one around it; below zero if it is left out.

    That is the best within its article or main element, or of the sections that
    it lies in. Outside of articles, mere links count with the nearest section only.
    """
    holding, at = {best}, best
    while at:
        at = paths[at].parent
        holding.add(at)
    top = fused.copy()  # the best of each path and those below it
    for i in range(len(paths) - 1, 0, -1):
        if not paths[i].doubtful or i in holding:
            top[paths[i].parent] = max(top[paths[i].parent], top[i])
    around, scores = [0.0] * len(paths), [0.0] * len(paths)
    for i, path in enumerate(paths):
        if i and (scores[path.parent] < 0 or path.doubtful and i not in holding):
            scores[i] = -1.0
            continue
        around[i] = top[i] if i and path.marked == i else max(around[path.parent], fused[i] if path.tag in SECTIONS else 0)
        nearest = fused[path.section]
        if fused[i] or paths[path.marked].tag == "article":
            nearest = max(around[i], nearest)
        elif paths[path.section].tag not in SECTIONS:
            nearest = 0
        scores[i] = (fused[i] + nearest) / 2
    return scores


def main_text(html: str) -> str:
    """The blocks of a page's main text, separated by empty lines.

    If the best path lies in an article or main element, text outside of these
    is left out. Otherwise they may be teasers, and the score alone decides;
    headings then count with what follows them.
    """
    cut = html.rfind("<")
    if cut >= 0 and ">" not in html[cut:] and _TAG.match(html, cut):  # the page ends within a tag
        html = html[:cut]
    page = _Page()
    page.feed(html)
    paths, found = page.finish()
    fused = _fused(paths, found)
    best = max(range(len(paths)), key=lambda i: fused[i] * (DOUBT if paths[i].doubted else 1))
    of_paths = _smoothed(paths, fused, best)
    scores = [of_paths[path] for path, _, _ in found]
    least = LEAST_SCORE * max(scores, default=0)
    marked = paths[best].marked
    if not marked:
        for i in range(len(found) - 2, -1, -1):
            if paths[found[i][0]].tag in HEADINGS and scores[i] > 0:
                scores[i] = max(scores[i], scores[i + 1])
    return "\n\n".join(text for (path, text, _), score in zip(found, scores, strict=True) if score >= max(least, 0) and (paths[path].marked or not marked))


def extract_main_text(pages: DataFrame, html_col: str = "html", carry: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns of ``carry`` and ``text``, the main text of each page.

    Character references are decoded, white space within a block becomes one
    space, and blocks follow each other in page order. The text is empty where a
    page has none, as for null html. One row per input row, without a shuffle.
    """
    thin = pages.select(F.struct(*carry).alias("rest"), F.col(html_col).cast("string").alias("html"))

    def extracted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "html"):
            texts = [main_text(html.as_py() or "") for html in block.column("html")]
            yield pa.RecordBatch.from_arrays([block.column("rest"), pa.array(texts, pa.string())], ["rest", "text"])

    return thin.mapInArrow(extracted, schema_with(thin, ["rest"], "text string")).select("rest.*", "text")


def run_extract_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of all pages."""
    return extract_main_text(read_pages(spark, root)).withColumn("n_chars", F.length("text").cast("long"))
