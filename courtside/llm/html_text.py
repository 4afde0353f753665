"""Main text of web pages by the distribution of text over line blocks.

The markup is stripped into lines, one per block element. Lines of menus, footers, adverts and the like are
left out, unless a form or another wrapper of such a name holds most of the page's text. The others weigh as
much as their text; lists of links weigh nothing, and paragraphs, headings and all lines in an article element
always count as dense. The weights are summed over a sliding window: the article begins where the sums first surge to a share of their
peak, and ends where they last dive below it. All lines in between belong to it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.batches import read_table, text_runs

#: Lines per window.
WINDOW = 3
#: A window is dense from this share of the densest one's characters on, or from this many.
DENSE_SHARE, DENSE_CHARS = 0.1, 100
#: Wrappers within each other that can turn out to be content.
NESTED_WRAPPERS = 8
_TAG = re.compile(r"<!--|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>?")
#: Elements without article text.
_ASIDE = frozenset(
    "head nav header footer aside form script style noscript template svg math button select textarea iframe object"
    " canvas audio video dialog menu".split()
)
#: Their content is not markup.
_RAW = frozenset("script style textarea noscript template iframe".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr"
    " img".split()
)
#: Blocks of running text, whatever they link to.
_PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote".split())
#: Names in class, id and role attributes that mark what surrounds an article: whole, or after a prefix.
_MARKED = re.compile(
    r"(?:\S*[_-])?(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|comment|consent|notice|popup|modal|newsletter|subscribe|menu|nav\w*"
    r"|breadcrumbs?|sidebar|widget|footer|header|masthead|comments?|disqus|replies|share|sharing|social|related|recommended"
    r"|pagination|toolbar|contentinfo|complementary)"
    r"(?:[_-]+(?:bar|body|box|buttons?|container|form|items?|links?|list|posts|section|slot|unit|\d+))*",
    re.IGNORECASE,
)
#: Those of them that also serve as wrappers of whole pages.
_WRAPPERS = re.compile(r".*(?:header|masthead|banner|widget|social|shar(?:e|ing)|notice|promo\w*|toolbar|subscribe)(?:[_-].*)?", re.IGNORECASE)
#: Such names tell what a layout holds or lacks.
_LAYOUT = re.compile(r"(?:^|[_-])(?:has|with|without|no)[_-]", re.IGNORECASE)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)


def _marks(attributes: str) -> list[str]:
    """The names of an element that say that it holds no article text."""
    names = " ".join(next(filter(None, m), "") for m in _NAMES.findall(attributes)).split()
    return [name for name in names if _MARKED.fullmatch(name) and not _LAYOUT.search(name)]


class Line(NamedTuple):
    text: str
    weight: int


def lines_of(page: str, content: frozenset[int] = frozenset()) -> tuple[list[Line], dict[int, int]]:
    """Strip the markup: one line per block that isn't marked as a menu or the like.

    A line weighs its characters, or 0 if it is mostly links and neither prose nor in an article element.
    Prose and lines of articles are always dense. Also gives the characters of each form or wrapper that was left out, by the place
    where it begins; those that begin at ``content`` are kept.
    """
    lines: list[Line] = []
    wrappers: dict[int, int] = {}
    wrapper = -1
    parts: list[str] = []
    linked, in_link, aside, depth, at = 0, False, "", 0, 0
    block, articles, begun = "", 0, False

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text and not aside:
            links = 2 * linked > sum(map(len, parts)) and not articles and block not in _PROSE
            lines.append(Line(text, 0 if links else max(len(text), DENSE_CHARS * (articles > 0 or block in _PROSE))))
        elif text and wrapper >= 0:
            wrappers[wrapper] = wrappers.get(wrapper, 0) + sum(map(len, parts)) - linked
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            linked += len(text) * in_link

    while True:
        start = page.find("<", at)
        tag = _TAG.match(page, start) if start >= 0 else None
        if start >= 0 and not tag:  # a bare "<" is text
            add(page[at : start + 1])
            at = start + 1
            continue
        add(page[at : start if tag else len(page)])
        if not tag:
            break
        at = tag.end()
        if tag.group() == "<!--":
            end = page.find("-->", at)
            at = end + 3 if end >= 0 else len(page)
            continue
        name = (tag.group(2) or tag.group(5) or "").lower()
        if not name:
            continue
        ends, attributes = bool(tag.group(1) or tag.group(4)), tag.group(3) or tag.group(6) or ""
        if name == "a":
            in_link = not ends
        if name in _RAW and not ends:
            end = re.compile(f"</{name}", re.IGNORECASE).search(page, at)
            at = end.start() if end else len(page)
        if aside and not ends and (name == "main" or name == "article" and not begun and not _marks(attributes)):
            close()  # the element was a wrapper; articles after the first may be comments or teasers
            aside = ""
        if aside:  # until the element that began it ends; a body or article ends a forgotten one
            if name == aside and not attributes.endswith("/"):
                depth += -1 if ends else 1
            if depth == 0 or name in ("body", "article", "main") and aside == "head":
                close()
                aside = ""
            elif name not in _INLINE:
                close()
            continue
        if name not in _INLINE:
            close()
            block = "" if ends else name
        if name in ("article", "main"):
            articles = max(0, articles + (-1 if ends else 1))
            begun = begun or name == "article"
        if not ends and name not in _VOID and not attributes.endswith("/") and name not in ("html", "body", "article", "main"):
            marks = _marks(attributes)
            if (name in _ASIDE or marks) and start not in content:
                close()
                aside, depth = name, 1
                wraps = (name not in _ASIDE or name in ("form", "header")) and all(map(_WRAPPERS.fullmatch, marks))
                wrapper = start if wraps else -1
    close()
    return lines, wrappers


def _page_lines(page: str) -> list[Line]:
    """Lines of the page; a form or marked wrapper with most of its text counts as content."""
    content: frozenset[int] = frozenset()
    for _ in range(NESTED_WRAPPERS):
        lines, wrappers = lines_of(page, content)
        largest = max(wrappers, key=wrappers.__getitem__, default=-1)
        total = sum(line.weight for line in lines) + sum(wrappers.values())
        if 2 * wrappers.get(largest, 0) <= total or wrappers[largest] < DENSE_CHARS:
            break
        content |= {largest}
    return lines


def main_text(page: str, window: int = WINDOW) -> str:
    """Text between the page's first surge and its last dive."""
    lines = _page_lines(page)
    weights = np.array([line.weight for line in lines], dtype=np.int64)
    if not weights.any():
        return ""
    sums = np.convolve(weights, np.ones(window, dtype=np.int64))  # sums[i]: the window that ends with line i
    dense = np.flatnonzero(sums >= min(DENSE_CHARS, DENSE_SHARE * sums.max()))
    heavy = np.flatnonzero(weights)
    heavy = heavy[(heavy > dense[0] - window) & (heavy <= dense[-1])]
    return " ".join(line.text for line in lines[heavy[0] : heavy[-1] + 1])


def extract(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of ``html``, in place of any such column.

    Null or empty html, and pages of menus and the like alone, give an empty text.
    """
    kept = [c for c in pages.columns if c.lower() != "text"]
    source = next(c for c in kept if c.lower() == "html")

    def strip(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_runs(batches, source):
            found = [main_text(t.decode("utf-8", "replace")) if t else "" for t in texts]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], names=[*kept, "text"])

    return pages.select(*kept).mapInArrow(strip, pages.select(*kept).schema.add("text", "string"))


def extract_page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page, with its length."""
    found = extract(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
