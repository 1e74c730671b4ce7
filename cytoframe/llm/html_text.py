"""Main text of web pages by the distribution of text over lines.

Markup is stripped to lines, one for each block of the page.  A line weighs its
length; links, and elements whose names tell that they stand beside the text,
weigh a tenth.  Weights are summed over sliding windows of lines.  The main text
runs from the surge of these sums over a threshold to their dive below it; the
threshold is a share of the sum that is typical for the page's text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW_LINES = 3
LIGHT = 0.1  # weight of a character in a link or beside the text
SURGE = 0.25  # threshold as a share of the typical window sum
PART = 0.25  # least weight of a stretch of text, as a share of the heaviest one
# Elements whose text a reader does not see, and elements beside the article.
HIDDEN = "script|style|noscript|template|textarea|select|svg|iframe|title"
BESIDE = {"nav", "header", "footer", "aside", "menu", "dialog", "button"}
ARTICLE = {"article", "main"}
WHOLE = ARTICLE | {"html", "body"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
SIDE_WORD = (r"(?:ads?|advert\w*|banner|sponsor\w*|cookies?|notice|popup|sidebar|comments?|navigation|menu|breadcrumbs?|share|social|"
             r"related|newsletter)")
SHAPE_WORD = "(?:area|bar|block|box|container|form|list|section|signup|slot|unit|widget|wrapper)"
SIDE_NAME = re.compile(rf"{SIDE_WORD}(?:[-_](?:{SIDE_WORD}|{SHAPE_WORD}))*", re.I)
ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+"""  # a quoted value may hold ">"
TAG = re.compile(rf"<!--.*?(?:-->|\Z)|<svg(?=[\s/>]){ATTRIBUTES}(?<=/)>|<({HIDDEN})(?=[\s/>]){ATTRIBUTES}>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|"
                 rf"<(/?)([a-zA-Z][^\s/>]*)({ATTRIBUTES})>", re.S | re.I)
SPACE = re.compile(r"[ \t\n\r\f\v]+")


class Line(NamedTuple):
    """Text of one block of the page and where it stands."""

    text: str
    linked: int  # characters in links
    side: int  # elements around it that look like side elements
    bare: bool  # in a menu, footer or the like, with no article element between
    article: bool
    heading: bool
    place: int  # equal for paragraphs and headings that follow each other in one element


def named_beside(attributes: str) -> bool:
    """Whether a whole class, id or role says that an element stands beside the text."""
    return any(SIDE_NAME.fullmatch(name) for found in NAMES.findall(attributes) for name in "".join(found).split())


def lines(page: str) -> list[Line]:
    """Every block of the page that has text."""
    out, text, at = [], [], 0
    stack: list[tuple[str, int, int, bool]] = []  # open elements that tell where text stands, with the state before each
    side = article = linked = place = 0
    bare = link = heading = False

    def close():
        nonlocal linked
        line = SPACE.sub(" ", html.unescape("".join(text))).strip(" ")
        if line:
            out.append(Line(line, min(linked, len(line)), side, bare, article > 0, heading, place))
        text.clear()
        linked = 0

    for tag in TAG.finditer(page):
        text.append(page[at:tag.start()])
        if link:
            linked += tag.start() - at
        at = tag.end()
        name = (tag[3] or "").lower()
        if name == "br":
            text.append(" ")
        elif name == "a":
            link = not tag[2]
        if not name or name in INLINE:
            continue
        close()
        if name in VOID:
            continue
        heading = name in HEADINGS and not tag[2]
        place += name != "p" and name not in HEADINGS
        if not tag[2]:
            closed = name in BESIDE and not (name == "header" and article)
            beside = closed or name == "form" or name not in WHOLE and named_beside(tag[4])
            if beside or name in ARTICLE or any(s[0] == name for s in stack):
                stack.append((name, side, article, bare))
                side += beside
                article += name in ARTICLE
                bare = name not in ARTICLE and (bare or closed)
        else:
            here = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if here is not None:
                _, side, article, bare = stack[here]
                del stack[here:]
    text.append(page[at:])
    close()
    return out


def main_text(page: str, window: int = WINDOW_LINES) -> str:
    """The blocks between the surge and the dive of text, joined by an empty line."""
    found = [line for line in lines(page) if not line.bare]
    if not found:
        return ""
    _, linked, side, _, article, heading, place = (np.array(c) for c in zip(*found, strict=True))
    size = np.array([len(line.text) for line in found])
    weight = (size - (1 - LIGHT) * linked) * LIGHT ** side
    # A side element around the whole text is none: what counts is how deep most of the text stands.
    level = int(np.bincount(side, weight).argmax())
    article &= side == level
    # An article element counts unless it is only a teaser beside the text.
    article &= weight[article].sum() >= LIGHT * weight.sum()
    if article.any():
        weight[~article] *= LIGHT

    def sums():
        return np.convolve(weight, np.ones(window))[window // 2:][:len(weight)]

    order = np.argsort(sums())
    half = np.searchsorted(np.cumsum(weight[order]), weight.sum() / 2)
    threshold = SURGE * sums()[order[min(half, len(order) - 1)]]
    weight[article] = np.maximum(weight[article], threshold)  # short lines of an article do not end it
    high = sums() >= threshold * (1 - 1e-9)
    edges = np.flatnonzero(np.diff(high, prepend=False, append=False)).reshape(-1, 2)
    mass = np.array([weight[a:b].sum() for a, b in edges])
    text = edges[mass >= PART * mass.max()]
    # Windows reach over the edge of the text; a line there counts if it has its part of the threshold.
    own = weight >= threshold / window * (1 - 1e-9)
    inside = np.flatnonzero(own[text[0, 0]:text[-1, 1]]) + text[0, 0]
    surge, dive = int(inside[0]), int(inside[-1])
    # Short paragraphs beside the outer ones belong to them, and so do headings above.
    while surge and (heading[surge - 1] or place[surge - 1] == place[surge]) and side[surge - 1] <= level:
        surge -= 1
    dive = max([dive, *np.flatnonzero((place == place[dive]) & ~heading & (side <= level))])
    kept = (side <= level) & (own | ~article.any()) & (own | (2 * linked <= size))
    return "\n\n".join(found[i].text for i in range(surge, dive + 1) if kept[i])


def extract(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """The input with the page's main text instead of its html; empty for null, empty or bare pages."""
    others = [c for c in pages.columns if c not in (html_col, text_col)]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.select(*others).schema.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = [main_text(page or "") for page in batch.column(len(others)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(text, pa.string())], [*others, text_col])

    return pages.select(*others, html_col).mapInArrow(run, f"{fields}, `{text_col}` string")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return extract(pages).withColumn("n_chars", F.char_length("text").cast("long"))
