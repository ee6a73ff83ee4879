"""Main text of web pages, from the density of text against markup.

The standard library's parser streams a page's events. Text between block
boundaries forms a line with a text-to-tag ratio; the ratios, smoothed with a
Gaussian along the page, are split by a threshold into content and the rest.
An article or main element that holds nearly all content is the article; on
pages without one it is the smallest element that does. It grows by enclosing
elements as long as they add only content and headings. All its lines are kept,
short ones included. Elements that HTML marks as something else (menus, footers,
...) are left out from the start, and so are those whose class names do (adverts,
comments, ...), unless nearly all text of the page is in them.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold article text.
ASIDE = frozenset(
    "aside button canvas datalist dialog footer head iframe math menu nav noscript object script select "
    "style svg template textarea title".split()
)
# Words in class, id or role names that mark something other than the article.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disqus footer form gdpr login menu modal nav navbar navigation "
    "newsletter notice notices pagination popup promo promoted related reply respond search share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split()
)
# Elements that go on within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
#: A page with less than this part of its text outside of doubted elements is wrapped in one,
WRAPPED = 0.1
#: if that holds at least so many characters; a login form or a notice has fewer.
LEAST = 250
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that an opening tag of the same kind ends.
CLOSES = {
    "p": {"p"}, "li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "option": {"option"},
}
# Elements that end an open paragraph when they begin.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol "
    "pre section table ul".split()
)


class LineParser(HTMLParser):
    """Collects lines of text with their tag counts, and the tree of elements, numbered as they open."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []  # text, tags before it, innermost element
        self.stack: list[tuple[str, int, bool]] = []  # tag, number, whether it is left out
        self.opened: Counter[str] = Counter()
        self.text: list[str] = []
        # By element; 0 is the page.
        self.parent, self.article, self.heading, self.doubted = [0], [False], [False], [0]
        self.tags = 0

    def end_line(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.lines.append((text, self.tags, self.stack[-1][1] if self.stack else 0))
            self.tags = 0
        self.text.clear()

    def doubts(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        """Whether the element's kind or names speak against article text."""
        if tag in ("html", "body", "main", "article"):
            return False
        within = self.opened["main"] or self.opened["article"]
        if tag == "form" or tag == "header" and not within:
            return True
        names = {w for k, v in attrs if k in ("class", "id", "role") and v for w in re.split("[^a-z]+", v.lower())}
        return bool(names & ASIDE_NAMES) or "header" in names and not within

    def close_to(self, depth: int) -> None:
        if any(t not in INLINE for t, _, _ in self.stack[depth:]):
            self.end_line()
        self.opened.subtract(t for t, _, _ in self.stack[depth:])
        del self.stack[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        ends = CLOSES.get(tag, set()) | ({"p"} if tag in ENDS_PARAGRAPH else set())
        if any(self.opened[t] for t in ends):
            for depth in range(len(self.stack) - 1, -1, -1):
                if (open_tag := self.stack[depth][0]) in ends:
                    self.close_to(depth)
                    break
                if open_tag not in INLINE and open_tag != "p":
                    break
        if tag == "br":
            self.text.append(" ")
        elif tag not in INLINE:
            self.end_line()
        if tag not in VOID:
            _, above, out = self.stack[-1] if self.stack else ("", 0, False)
            number = len(self.parent)
            self.parent.append(above)
            self.article.append(tag in ("article", "main"))
            self.heading.append(tag in HEADINGS or self.heading[above])
            self.doubted.append(number if self.doubts(tag, attrs) else self.doubted[above])
            self.stack.append((tag, number, out or tag in ASIDE))
            self.opened[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if self.opened[tag]:
            depth = next(d for d in range(len(self.stack) - 1, -1, -1) if self.stack[d][0] == tag)
            self.close_to(depth)

    def handle_data(self, data: str) -> None:
        if not (self.stack and self.stack[-1][2]):
            self.text.append(data)

    def trusted_lines(self) -> list[tuple[str, int, int]]:
        """The lines outside of doubted elements.

        Where next to nothing is outside, the doubt was wrong for the element
        with most text of its own, such as a form around the whole page, and for
        those that enclose it.
        """
        own: Counter[int] = Counter()
        for text, _, element in self.lines:
            own[self.doubted[element]] += len(text)
        trusted = {0}
        element, size = max(own.items(), key=lambda x: x[1], default=(0, 0))
        if own[0] < WRAPPED * sum(own.values()) and size >= LEAST:
            while element:
                trusted.add(element)
                element = self.doubted[self.parent[element]]
        return [line for line in self.lines if self.doubted[line[2]] in trusted]


def smooth(ratios: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Gaussian smoothing along the page; lines past its ends do not count."""
    reach = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    inner = slice(reach, reach + len(ratios))
    return np.convolve(ratios, kernel)[inner] / np.convolve(np.ones(len(ratios)), kernel)[inner]


def main_text(html: str | None, share: float = 0.9) -> str:
    """The article's lines, joined by newlines; empty if the page has none.

    ``share`` is the part of the content's characters that the chosen element
    must hold.
    """
    parser = LineParser()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    lines = parser.trusted_lines()
    if not lines:
        return ""
    length = np.array([len(text) for text, _, _ in lines], float)
    ratios = smooth(length / np.maximum(1, [tags for _, tags, _ in lines]))
    content = ratios >= min(ratios.std(), ratios.max())
    # Sums over each element's lines, and its last descendant; the elements within come after it.
    size = len(parser.parent)
    weight, inside, other, last = [0.0] * size, [0] * size, [0] * size, list(range(size))
    for (_, _, element), characters, counts in zip(lines, (length * content).tolist(), content.tolist(), strict=True):
        weight[element] += characters
        inside[element] += 1
        other[element] += not (counts or parser.heading[element])
    for element in range(size - 1, 0, -1):
        above = parser.parent[element]
        weight[above] += weight[element]
        inside[above] += inside[element]
        other[above] += other[element]
        last[above] = max(last[above], last[element])
    # Of the elements that hold the share, the last one is the innermost. One that holds a single
    # line is a paragraph, not an article.
    enough = share * weight[0]
    holders = [e for e in range(size) if weight[e] >= enough and (inside[e] > 1 or parser.article[e] and inside[e])]
    known = [e for e in holders if parser.article[e]]
    article = max(known or holders, default=0)
    outer, element = [], article
    while element:
        element = parser.parent[element]
        outer.append(element)
    if known:  # nothing outside of all article and main elements belongs to it
        outer = outer[: max((i + 1 for i, e in enumerate(outer) if parser.article[e]), default=0)]
    for element in outer:
        if other[element] > other[article]:
            break
        article = element
    return "\n".join(text for text, _, element in lines if article <= element <= last[article])


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of each of ``pages`` (page_id, url, html): page_id, url, text.

    A null or empty html, or one without an article, has an empty text.
    Repeated rows are kept; an empty table gives no rows; further columns are
    ignored.
    """

    def extract(batches):
        for batch in batches:
            texts = [main_text(html) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"]
            )

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")
