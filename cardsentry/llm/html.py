"""Main-text extraction with a site style tree.

Pages of one host share a layout.  Merging their element trees shows which boxes carry
content and which belong to the template.  Every box (``div``, ``section``, ``table`` and the
like) has two importances: how much its layout, the row of elements inside it, differs between
the host's pages, and how much its text does.  A box that is much the same everywhere is cut
from every page.  One whose own paragraphs differ is the article's, and nothing inside it is
cut on these grounds.  Markup that names itself as navigation, adverts, forms and the like goes
as well.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.workers import ship_with_functions
from cardsentry.plans.workspace import stored

ship_with_functions(__name__)

# Elements whose content is never part of an article.
DROPPED = {
    "aside", "button", "canvas", "dialog", "footer", "form", "head", "iframe", "input", "math", "menu", "nav",
    "noscript", "object", "select", "svg", "template", "textarea", "title",
}
RAW = {"script", "style", "textarea", "title", "noscript", "iframe"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
BOXES = {"center", "div", "dl", "ol", "section", "table", "tr", "td", "ul"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
ARTICLE = {"article", "main"}
# Words in a class, id or role that name page furniture outside an article.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert|advertisement|banner|breadcrumbs?|comments?|cookies?|disqus|footer|header|menu|modal|nav|"
    r"navbar|navigation|newsletter|notice|pagination|popup|promo|promoted|related|replies|share|sharing|sidebar|social|"
    r"sponsor(?:ed)?|subscribe|toolbar|widget)(?:$|[\s_-])"
)
# Whole names that do so for a box inside an article.
FURNITURE_INSIDE = {
    "ad", "ads", "advert", "advertisement", "comments", "disqus", "newsletter", "promo", "related", "replies", "share",
    "sharing", "sidebar", "social", "sponsored", "subscribe",
}
# Start tags that end an open element of these kinds without its end tag.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# The next part of a tag: its end, or an attribute.  Quotes count only around a whole value.
PART = re.compile(
    r"""[\s/]*+(?:(?P<end>>)|(?P<name>[^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:"(?P<a>[^"]*+)(?P<qa>"?)|'(?P<b>[^']*+)(?P<qb>'?)|(?P<c>[^\s>]*+)))?+)"""
)
NAME = re.compile(r"/?[a-zA-Z][^\s/>]*+")
LABELS = {"class", "id", "role"}
# Mean importance of layout and text, as a share of the most possible, below which a box belongs to the template.
LEAST_IMPORTANCE = 0.3
# Share of a host's pages that a box must be on to be judged, so that a host has few such boxes.
LEAST_SHARE = 0.05
# Judged boxes that are sent to all tasks at once; more take further passes over the hosts.
BOXES_AT_ONCE = 200_000


def mark(parts: tuple) -> int:
    """A 64-bit hash that is the same in every process."""
    return int.from_bytes(blake2b(repr(parts).encode("utf-8", "replace"), digest_size=8).digest(), signed=True)


def markup(html: str) -> Iterator[tuple[str, str, str]]:
    """(text, tag, labels): each tag with the text before it, and last the text after all tags.

    An end tag's name starts with a slash; labels are its class, id and role.  As browsers do,
    a tag or comment that never ends swallows the rest of the page.
    """
    at, done, size = 0, 0, len(html)
    while (at := html.find("<", at)) >= 0:
        name = NAME.match(html, at + 1)
        if not name and html[at + 1 : at + 2] not in ("!", "?", "/"):
            at += 1
            continue
        text, labels, after = html[done:at], [], at + 1
        if not name:
            mark = "-->" if html.startswith("<!--", at) else ">"
            after = html.find(mark, at + 2)
            at = done = after + len(mark) if after >= 0 else size
            yield text, "", ""
            continue
        after = name.end()
        while (part := PART.match(html, after)) and not part["end"]:
            after = part.end()
            if part["a"] is not None and not part["qa"] or part["b"] is not None and not part["qb"]:
                part = None
                break
            if part["name"].lower() in LABELS:
                labels.append(part["a"] or part["b"] or part["c"] or "")
        at = done = part.end() if part else size
        tag = name[0].lower() if part else ""
        if tag in RAW:
            end = re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.IGNORECASE).search(html, at)
            at = done = end.end() if end else size
            tag = ""
        yield text, tag, unescape(" ".join(labels)).lower()
    yield html[done:], "", ""


@dataclass
class Element:
    """An open element; the numbers describe what its box holds so far."""

    name: str
    box: int
    dropped: bool
    is_box: bool = False
    kept: bool = False  # inside an article's box: nothing is cut
    layout: int = 0
    text: int = 0
    own: int = 0
    inside: Counter = field(default_factory=Counter)


def blocks(html: str, judge: Callable[[int], bool | None] = lambda box: None, boxes: list | None = None) -> Iterator[str]:
    """The text of each block of a page, outside furniture and template boxes.

    ``judge`` says of a box whether it belongs to the template (True), to an article (False)
    or to neither.  ``boxes`` gets (box, layout, text, own text) of every box, as hashes.  A
    box is known by the names and labels of the boxes around it and its number among its like.
    White space within a block is one space; unclosed and misnested elements are closed where
    HTML closes them.
    """
    page = Element("", 0, False, is_box=True)
    stack, around, opened, parts = [page], [page], Counter(), []

    def block() -> Iterator[str]:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            around[-1].own = around[-1].text = mark((around[-1].text, text))
            yield text

    def close() -> str:
        gone = stack.pop()
        opened[gone.name] -= 1
        if gone.is_box:
            around.pop()
            around[-1].text = mark((around[-1].text, gone.text))
            if boxes is not None and not gone.dropped:
                boxes.append((gone.box, gone.layout, gone.text, gone.own))
        return gone.name

    for text, tag, labels in markup(html):
        if not stack[-1].dropped:
            parts.append(text)
        name = tag.removeprefix("/")
        if not name:
            continue
        if name not in INLINE:
            yield from block()
        if tag != name:
            if opened[name]:
                while close() != name:
                    pass
            continue
        if name in VOID:
            continue
        if name not in INLINE:
            while opened["p"] and (stack[-1].name == "p" or stack[-1].name in INLINE):
                close()
            while stack[-1].name in CLOSES.get(name, ()):
                close()
        above, inside = around[-1], bool(opened["article"] or opened["main"])
        dropped = stack[-1].dropped or name in DROPPED or name == "header" and not inside
        if name in BOXES and inside:
            dropped = dropped or not FURNITURE_INSIDE.isdisjoint(labels.split())
        elif not inside and name not in ("html", "body", *ARTICLE, *HEADINGS):
            dropped = dropped or bool(FURNITURE.search(labels))
        element = Element(name, above.box, dropped)
        above.layout = mark((above.layout, name))
        if name in BOXES and not dropped:
            above.inside[name, labels] += 1
            box = mark((above.box, name, labels, above.inside[name, labels]))
            verdict = None if above.kept or inside else judge(box)
            element = Element(name, box, bool(verdict), is_box=True, kept=above.kept or verdict is False)
            around.append(element)
        stack.append(element)
        opened[name] += 1
    yield from block()
    while len(stack) > 1:
        close()
    if boxes is not None:
        boxes.append((0, page.layout, page.text, page.own))


def host(url: Column) -> Column:
    """The host of a URL in lower case; pages without one count as one site."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#:]*)", 1))


def _page_boxes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for site, html in zip(batch["host"], batch["html"], strict=True):
            boxes: list[tuple] = []
            for _ in blocks(html, boxes=boxes):
                pass
            rows += [(site, boxes[-1][2], *box) for box in boxes]
        yield pd.DataFrame(rows, columns=["host", "page", "box", "layout", "text", "own"])


def style_tree(pages: DataFrame) -> DataFrame:
    """(host, box, is_template) of the boxes that are much the same on a host's pages, or have an article's own text.

    Importance is the entropy of what pages have in a box, as a share of the most possible;
    a single page tells nothing.  Equal pages count once, so that a much-copied article is
    not taken for a template.
    """
    texts = pages.select(host(F.col("url")).alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    found = stored(texts.mapInPandas(_page_boxes, "host string, page long, box long, layout long, text long, own long").distinct(), "boxes")

    def importance(kind: str) -> DataFrame:
        counts = found.groupBy("host", "box", kind).count()
        n, weighted = F.sum("count"), F.sum(F.col("count") * F.log("count"))
        varied = F.when(n > 1, 1 - weighted / (n * F.log(n))).otherwise(1.0)
        return counts.groupBy("host", "box").agg(varied.alias(kind), n.alias("n"), F.max(F.col(kind) != 0).alias(f"has_{kind}"))

    merged = importance("layout").join(importance("text").drop("n"), ["host", "box"]).join(importance("own").drop("n"), ["host", "box"])
    sizes = merged.where("box = 0").select("host", F.col("n").alias("pages"))
    judged = merged.where("box != 0 AND n > 1").join(sizes, "host").where(F.col("n") >= F.col("pages") * LEAST_SHARE)
    template = (F.col("layout") + F.col("text")) / 2 < LEAST_IMPORTANCE
    article = F.col("has_own") & (F.col("own") >= LEAST_IMPORTANCE)
    return judged.where(template | article).select("host", "box", template.alias("is_template"))


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every page row: its blocks in page order, one to a line.

    A null or empty page has an empty text.  Headings and paragraphs are never cut on their
    own, nor is anything inside an ``article`` or ``main`` element for being on other pages too.
    """
    tree = stored(style_tree(pages), "style-tree")
    passes = max(1, math.ceil(tree.count() / BOXES_AT_ONCE))
    rows = pages.select("page_id", "url", host(F.col("url")).alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    result = None
    for part in range(passes):
        mine = F.pmod(F.xxhash64("host"), F.lit(passes)) == part
        shared = pages.sparkSession.sparkContext.broadcast({(r[0], r[1]): r[2] for r in tree.where(mine).collect()})

        def extract(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for batch in batches:
                texts = [
                    "\n".join(blocks(html, lambda box, site=site: shared.value.get((site, box))))
                    for site, html in zip(batch["host"], batch["html"], strict=True)
                ]
                yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts})

        found = rows.where(mine).mapInPandas(extract, "page_id long, url string, text string")
        result = found if result is None else result.unionByName(found)
    return result
