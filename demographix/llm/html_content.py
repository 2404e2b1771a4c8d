"""Extract the main text of web pages from the density of text among tags.

The events of the standard library's streaming parser are gathered into lines,
one per block element. Each line gets its ratio of text to tags; the ratios are
smoothed with a Gaussian, so that short lines take after their surroundings, and
split into two clusters around a threshold. The parts of the page that hold
lines of the upper cluster are its content, with all their lines.

Lines inside elements that announce themselves as something else (menus,
footers, adverts, forms, ...) never count, unless they are wrappers: marked
elements and forms around the content itself. Reader comments are never
wrappers, whatever they hold. An id made from a heading, such as
``social-impact``, announces nothing, and headings are content by themselves.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SMOOTHING = 1.0

#: Elements that end the line before them and start a new one.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split())
#: Elements whose text is never content.
DROPPED = frozenset(
    "aside button canvas datalist dialog footer form head iframe input map menu nav noscript object option script "
    "select style svg template textarea title".split())
#: Elements that never have an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold the parts of a page.
PARTS = frozenset("article body div main section".split())
#: Parts that are content as a whole, with the parts inside them.
WHOLE = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_COMMENTS = r"comments?|disqus|replies"
_OTHER = (r"ad|ads|advert\w*|banner|breadcrumbs?|cookies?|consent|footer|menu|modal|nav|navbar|navigation|newsletter|"
          r"notice|popup|promo\w*|related|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget")
#: Words that say where or in what shape a part of a page is, not what it is about.
_LAYOUT = (r"area|bar|block|body|bottom|box|buttons?|center|column|container|content|form|global|group|header|icons|inner|"
           r"items?|left|links|list|main|outer|page|panel|posts?|primary|reader|right|secondary|section|signup|site|slot|"
           r"thread|top|user|wrap|wrapper|\d+")
#: Words in a class or role that announce something other than content.
_MARKED = re.compile(rf"(?:^|[\s_-])(?:{_COMMENTS}|{_OTHER})(?:$|[\s_-])", re.IGNORECASE)
#: Ids that hold such a word and otherwise only words of layout.
_MARKED_ID = re.compile(
    rf"\s*(?:(?:{_LAYOUT})[_-]+)*(?:{_COMMENTS}|{_OTHER})(?:[_-]+(?:{_COMMENTS}|{_OTHER}|{_LAYOUT}))*\s*", re.IGNORECASE)
#: Single class names, roles or ids of reader comments.
_READERS = re.compile(
    rf"(?:^|.*\s)(?:(?:{_LAYOUT})[_-]+)*(?:{_COMMENTS})(?:[_-]+(?:{_COMMENTS}|{_LAYOUT}))*(?:$|\s.*)", re.IGNORECASE | re.DOTALL)
#: An open element of the first kind ends when one of the second kind starts.
_CLOSED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"},
              "th": {"td", "th", "tr"}, "tr": {"tr"}}


def _announced(tag: str, attrs: list) -> tuple[bool, bool]:
    """Whether an element is marked as something other than content, and
    whether as reader comments."""
    if tag in HEADINGS or tag in ("html", "body"):
        return False, False
    marked = readers = False
    for name, value in attrs:
        if value and name in ("class", "id", "role") and _MARKED.search(value):
            if name != "id" or _MARKED_ID.fullmatch(value):
                marked = True
                readers = readers or bool(_READERS.fullmatch(value))
    return marked, readers


@dataclass
class _Marked:
    """A marked element or form, and what it holds."""

    outer: int
    in_article: bool
    article: bool = False
    heading: bool = False
    size: int = 0


class _Lines(HTMLParser):
    """Collects (part of the page, text, number of tags) per line of content.

    ``wrappers`` numbers the marked elements and forms that are not dropped.
    """

    def __init__(self, wrappers: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        # tag, dropped, part, part is whole, innermost marked element (-1 within what is dropped anyway)
        self.open: list[tuple[str, bool, int, bool, int]] = [("", False, 0, False, 0)]
        # Depths of the open elements by tag, of all blocks and of all parts.
        self.at: defaultdict[str, list[int]] = defaultdict(list)
        self.blocks: list[int] = []
        self.parts: list[int] = []
        self.wrappers = wrappers
        self.marked = [_Marked(0, False)]  # the first stands for the page
        self.article_text = False
        self.lines: list[tuple[int, str, int]] = []
        self.whole: set[int] = set()
        self.text: list[str] = []
        self.tags = 0
        self.outer = [0]  # the part around each part

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((self.open[-1][2], text, self.tags))
            self.tags = 0
        self.text = []

    def close_from(self, depth: int) -> None:
        """End the open elements at ``depth`` and deeper."""
        while len(self.open) > depth:
            tag = self.open.pop()[0]
            self.at[tag].pop()
            if tag in BLOCKS:
                self.blocks.pop()
            if tag in PARTS:
                self.parts.pop()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.tags += not self.open[-1][1]
        if tag in BLOCKS:
            self.end_line()
            if self.at["head"] and tag == "body":
                self.close_from(self.at["head"][-1])
            elif self.blocks and tag in _CLOSED_BY.get(self.open[self.blocks[-1]][0], ()):
                self.close_from(self.blocks[-1])
        if tag in VOID:
            if tag == "br":
                self.text.append(" ")
            return
        _, dropped, part, whole, within = self.open[-1]
        marked, readers = _announced(tag, attrs)
        in_article = bool(self.at["article"] or self.at["main"])
        marked = marked or tag == "form"
        if readers or (tag == "header" and not in_article) or (tag in DROPPED and tag != "form"):
            dropped, within = True, -1
        elif within >= 0:
            self.marked[within].article |= tag in WHOLE and not marked
            self.marked[within].heading |= tag == "h1"
            if marked:
                self.marked.append(_Marked(within, in_article))
                within = len(self.marked) - 1
                dropped = dropped or within not in self.wrappers
        if tag in PARTS and not whole:
            self.outer.append(part)
            part, whole = len(self.outer) - 1, tag in WHOLE
            if whole:
                self.whole.add(part)
        depth = len(self.open)
        self.at[tag].append(depth)
        if tag in BLOCKS:
            self.blocks.append(depth)
        if tag in PARTS:
            self.parts.append(depth)
        self.open.append((tag, dropped, part, whole, within))

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
        # A stray end tag closes nothing, nor does one of a phrase beyond its part of the page.
        depths = self.at.get(tag)
        if depths and (tag in BLOCKS or not self.parts or depths[-1] > self.parts[-1]):
            self.close_from(depths[-1])

    def handle_data(self, data: str) -> None:
        _, dropped, _, whole, within = self.open[-1]
        if not dropped:
            self.text.append(data)
        if within >= 0 and (size := len(data.strip())):
            self.marked[within].size += size
            self.article_text |= whole and not within

    def found_wrappers(self) -> frozenset[int]:
        """Marked elements and forms around an article, or around a main heading
        or most of the text unless the page has an article elsewhere."""
        for element in reversed(self.marked[1:]):
            outer = self.marked[element.outer]
            outer.article |= element.article
            outer.heading |= element.heading
            outer.size += element.size
        return frozenset(
            i for i, e in enumerate(self.marked) if i and (e.article or (
                (e.heading or 2 * e.size > self.marked[0].size) and (e.in_article or not self.article_text))))


def smoothed(values: np.ndarray, sigma: float = SMOOTHING) -> np.ndarray:
    """Gaussian smoothing that leaves a constant series unchanged at its ends."""
    reach = np.arange(-3, 4)
    kernel = np.exp(-0.5 * (reach / sigma) ** 2)
    return np.convolve(values, kernel)[3:-3] / np.convolve(np.ones(len(values)), kernel)[3:-3]


def threshold(values: np.ndarray) -> float:
    """The border between the two clusters of the values (one-dimensional k-means).

    Clusters whose means differ by less than a factor of two count as one.
    """
    border = float(values.mean())
    while True:
        low, high = values[values < border], values[values >= border]
        if not len(low) or not len(high):
            return border
        moved = (float(low.mean()) + float(high.mean())) / 2
        if abs(moved - border) < 1e-9:
            return border if high.mean() >= 2 * low.mean() else float(values.min())
        border = moved


def _parsed(html: str, wrappers: frozenset[int] = frozenset()) -> _Lines:
    parser = _Lines(wrappers)
    parser.feed(html)
    parser.close()
    parser.end_line()
    return parser


def main_text(html: str | None) -> str:
    """The content lines of a page, white space within each turned into single
    spaces, joined by blank lines. Null, empty or textless pages give ''."""
    if not html:
        return ""
    parser = _parsed(html)
    if wrappers := parser.found_wrappers():
        parser = _parsed(html, wrappers)
    lines = parser.lines
    if not lines:
        return ""
    ratios = smoothed(np.array([len(text) / max(1, tags) for _, text, tags in lines]))
    border = threshold(ratios)
    chosen, weight = Counter(), Counter()
    for (part, text, _), ratio in zip(lines, ratios):
        weight[part] += len(text)
        chosen[part] += len(text) * bool(ratio >= border)
    # A part is content if most of its text is dense, or if it holds most of the page;
    # an article if any of its text is dense.
    total = sum(weight.values())
    content = {p for p in weight if 2 * chosen[p] >= weight[p] or 2 * weight[p] > total or (chosen[p] and p in parser.whole)}
    if not content & parser.whole:
        # Without an article, the smallest part around most of the dense text stands for it.
        dense, within = sum(chosen.values()), [chosen[p] for p in range(len(parser.outer))]
        for part in range(len(within) - 1, 0, -1):
            if 2 * within[part] > dense:
                break
            within[parser.outer[part]] += within[part]
        else:
            part = 0
        inside = {part}
        for inner in range(part + 1, len(within)):
            if parser.outer[inner] in inside:
                inside.add(inner)
        content |= inside
    return "\n\n".join(text for part, text, _ in lines if part in content)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py()) for html in batch.column(2)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            ["page_id", "url", "text", "n_chars"])


def extract_pages(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages(page_id, url, html)``."""
    return pages.select("page_id", "url", "html").mapInArrow(
        _extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_pages(spark.read.parquet(f"{tables}/pages.parquet"))
