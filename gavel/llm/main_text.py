"""Extracts the main text of web pages.

Parser events are gathered into lines, one per block of the page, each with its text and number of
tags. The ratio of text to tags, smoothed along the page with a Gaussian, tells prose from menus and
lists of links: lines at or above the page's mean form the content clusters. The article, or else
the smallest box that holds all such lines, is the main region and is kept whole, short lines and
the boxes within it included. Parts
that say what they are (navigation, page headers and footers, sidebars, forms, notices, adverts,
comments) don't count as content, unless a form or a name encloses most of the page's prose.
"""

from __future__ import annotations

import re
from collections import defaultdict
from heapq import heapify, heappop, heappush
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
REGIONS = frozenset("article main".split())
BOXES = frozenset(
    "article aside blockquote body details dialog div dl fieldset figure footer form header html main nav ol section"
    " table ul".split()
)
HIDDEN = frozenset(
    "aside audio button canvas dialog footer head iframe menu nav noscript object script select style svg template"
    " textarea title video".split()
)
#: Words in class, id or role that name a part which isn't the article.
PARTS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice"
    " notification pagination popup promo promotion related replies reply respond search share sharing sidebar signup"
    " social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that leave the meaning of a part's name as it is, as in site-footer or comment-list.
PLAIN = frozenset(
    "area bar block body box button buttons container form item items link links list main page post posts primary"
    " policy secondary section site slot top unit wrapper".split()
)
#: Words before a part's name that say whether the page has it, as in has-sidebar.
STATES = frozenset("has hide is no show with without".split())
REPLIES = frozenset("comment comments disqus replies reply respond".split())
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def part_words(names: str) -> set[str]:
    """Words of PARTS in the names of parts. A name is one if it ends in such a word or has only plain ones
    besides: entry-footer, commentList and ad-unit name parts, has-sidebar and comments-open don't."""
    found = set()
    for name in names.split():
        words = [word.lower() for word in _WORD.findall(name)]
        if words and words[0] not in STATES and (words[-1] in PARTS or PARTS | PLAIN >= set(words)):
            found |= PARTS & set(words)
    return found


class _Lines(HTMLParser):
    """Collects (text, tags, box, region, part) per line.

    ``part`` is the innermost form or named part around the line, 0 outside of all, or -1 where the
    line is never content.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, int, int]] = []
        self.text: list[str] = []
        self.tags = 0
        self.around = [0]  # the next larger box of each box
        self.parts = [(0, False)]  # the next larger part of each part, and whether it holds comments
        self.open: list[tuple[str, int, int, int]] = [("", 0, 0, 0)]  # tag, box, region, part
        self.places: dict[str, list[int]] = defaultdict(list)  # where in ``open`` each tag stands
        self.boxes = [0]  # where boxes stand

    def end_line(self, place: tuple[str, int, int, int] | None = None) -> None:
        text = " ".join("".join(self.text).split())
        if text or self.tags:
            self.lines.append((text, self.tags, *(place or self.open[-1])[1:]))
        self.text, self.tags = [], 0

    def close_to(self, *tags: str, beyond_boxes: bool = False) -> None:
        """Closes the innermost open element named in ``tags``, if need be together with boxes opened in it."""
        at = max((self.places[tag][-1] for tag in tags if self.places[tag]), default=0)
        if at and (beyond_boxes or at >= self.boxes[-1]):
            for tag, *_ in self.open[at:]:
                self.places[tag].pop()
                if tag in BOXES:
                    self.boxes.pop()
            del self.open[at:]

    def handle_starttag(self, tag, attrs):
        inline = tag in INLINE
        if not inline:
            self.end_line()
            if tag not in VOID:
                self.close_to("p")
                if tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
                    self.close_to(tag)
        self.tags += 1
        if tag in VOID:
            return
        _, box, region, part = self.open[-1]
        named = dict(attrs)
        if tag in HIDDEN or tag == "header" and not region or "hidden" in named:
            part = -1
        elif part >= 0 and tag not in ("html", "body"):
            words = part_words(" ".join(named.get(k) or "" for k in ("class", "id", "role")))
            if words or tag == "form":
                self.parts.append((part, self.parts[part][1] or bool(words & REPLIES)))
                part = len(self.parts) - 1
        if part >= 0 and tag in BOXES:
            self.around.append(box)
            box = len(self.around) - 1
            region = box if tag in REGIONS and not region else region
        if part != self.open[-1][3]:
            self.end_line()
        self.places[tag].append(len(self.open))
        if tag in BOXES:
            self.boxes.append(len(self.open))
        self.open.append((tag, box, region, part))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self.tags += 1
        if tag in VOID:
            return
        place = self.open[-1]
        self.close_to(tag, beyond_boxes=tag in BOXES or tag in HIDDEN)
        if tag not in INLINE or self.open[-1][3] != place[3]:
            self.end_line(place)

    def handle_data(self, data):
        self.text.append(data)

    def parse_marked_section(self, i, report=1):
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:  # an unknown section is skipped, as browsers do
            return self.parse_bogus_comment(i)


def smooth(values: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    reach = int(3 * sigma + 0.5)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(np.pad(values, reach, mode="edge"), weights / weights.sum(), "valid")


def boxes_within_common(boxes: set[int], around: list[int]) -> set[int]:
    """The smallest box that holds all the given ones, and every box in it. A box has a larger number than those around it."""
    known, inner = set(boxes), [-box for box in boxes]
    heapify(inner)
    while len(inner) > 1:
        outer = around[-heappop(inner)]
        if outer not in known:
            known.add(outer)
            heappush(inner, -outer)
    boxes = {-inner[0]}
    for box in range(-inner[0] + 1, len(around)):
        if around[box] in boxes:
            boxes.add(box)
    return boxes


def content_parts(lines: list[tuple[str, int, int, int, int]], parts: list[tuple[int, bool]]) -> set[int]:
    """The part that holds most of the page's prose, and those around it.

    Comments may outweigh the article, so they count only where a page has nothing else.
    """
    lines = [x for x in lines if x[4] >= 0]
    lines = [x for x in lines if not parts[x[4]][1]] or lines
    mean = sum(len(text) / max(tags, 1) for text, tags, *_ in lines) / max(len(lines), 1)
    prose = {0: 0}
    for text, tags, _, _, part in lines:
        if len(text) / max(tags, 1) >= mean:
            prose[part] = prose.get(part, 0) + len(text)
    part, found = max(prose, key=prose.get), {0}
    while part:
        found.add(part)
        part = parts[part][0]
    return found


def main_text(html: str | None) -> str:
    """Text of the page's article: blocks in page order joined by one space, white space within a
    block turned into one space. Null, empty and text-free pages give an empty string."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    lines = [x for x in parser.lines if x[0]]
    shown = content_parts(lines, parser.parts)
    lines = [(*x, part in shown) for *x, part in lines]
    if not any(content for *_, content in lines):
        return ""
    ratio = smooth(np.array([len(text) / max(tags, 1) if content else 0.0 for text, tags, _, _, content in lines]))
    content = np.array([x[4] for x in lines])
    chosen = content & (ratio >= min(ratio.mean(), ratio[content].max()))
    regions = {x[3] for x, own in zip(lines, chosen) if own and x[3]}
    boxes = boxes_within_common({x[2] for x, own in zip(lines, chosen) if own}, parser.around)
    return " ".join(text for text, _, box, region, own in lines if own and (region in regions if regions else box in boxes))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """pages (page_id, url, html) -> page_id, url, text, n_chars (code points of text).

    One row per input row; other columns are ignored. Each page is parsed whole and by itself.
    """

    def run(batches):
        for batch in batches:
            texts = [main_text(html) for html in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html").mapInArrow(
        run, "page_id long, url string, text string, n_chars long"
    )
