"""The main text of web pages, found by tag-path ratios.

A page is read into blocks of text, each with the path of tags from the root down to it.
Text that repeats one path holds the article if it is long and has punctuation; menus, links
and labels are short and have none.  So each path gets the mean length and the mean punctuation of
its blocks, both are smoothed over the blocks in page order and multiplied, and the blocks
above a threshold are content.  The element around them is the article, and all of its text
is kept, short headings and lists too.

Elements that say what they are (``nav``, ``aside``, ``form``, a class named "cookie-notice" or
"comments") are left out before.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from lakeshelf.sources.tables import read_input

#: Elements whose text never belongs to an article.
DROPPED = frozenset("nav header footer aside form script style noscript template iframe object svg canvas button select textarea "
                    "dialog menu head title audio video map math".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript iframe template svg".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements inside a line of text; all others start a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter nobr output q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
#: Words in a class, id or role that mark an element as no part of the article.
NOISE = frozenset("ad ads advert adverts advertisement advertising adsense sponsor sponsored sponsors promo promotion promoted banner "
                  "cookie cookies consent gdpr notice notices alert alerts popup modal overlay newsletter subscribe subscription signup paywall "
                  "sidebar sidebars aside widget widgets related recommended recommendations trending popular teaser teasers "
                  "share sharing social breadcrumb breadcrumbs nav navbar navigation menu menus pagination pager toolbar "
                  "header masthead topbar footer copyright colophon login search form "
                  "comment comments commentlist discussion disqus respond reply replies complementary contentinfo".split())
#: An element that names what it has or lacks (``has-sidebar``, ``comments-open``) is not that thing.
OTHERWISE = re.compile(r"(?:^|[-_])(?:has|no|with|without|hide|show)[-_]|[-_](?:open|closed|enabled|disabled|on|off|free)$", re.I)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Open elements that end when one of these starts, within the nearest element of the last list.
ENDED_BY = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"td", "th", "tr"}, {"table"}),
            "option": ({"option"}, {"select"})}
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
TAG_NAME = re.compile(r"/?[A-Za-z][^\s/>]*")
TAG_END = re.compile(r"""[^"'>]*+(?:(?:"[^"]*+"|'[^']*+')[^"'>]*+)*+>""")
PUNCTUATION = re.compile("[.,;:!?…。，、；：！？]")
#: Weights of a block's neighbours when ratios are smoothed, and the share of the deviation that content exceeds.
SMOOTHING = np.array([0.06, 0.24, 0.4, 0.24, 0.06])
THRESHOLD = 0.8
#: On pages that mark no article, it is the innermost element with so much of the content, and with the title if there is one.
ARTICLE_SHARE = 0.9
#: Of several marked articles, the largest counts if it has so much of the content.
MARKED_SHARE = 0.25
#: Elements whose text belongs to the article around them, however short.
TEXT_LEVEL = HEADINGS | frozenset("p ul ol dl pre blockquote figure table".split())
#: Deeper elements count as siblings, so that pages full of unclosed tags take no longer.
DEEPEST = 500


@dataclass(eq=False)
class Element:
    """An open or closed element; ``path`` names it and all around it."""

    tag: str
    parent: Element | None
    path: int = 0
    dropped: bool = False
    in_article: bool = False
    depth: int = 0


@dataclass
class Block:
    """Text between two block boundaries."""

    parent: Element
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join("".join(self.parts).split())


def _is_noise(tag: str, attributes: dict[str, str]) -> bool:
    if "hidden" in attributes or attributes.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", attributes.get("style", "")):
        return True
    names = " ".join(attributes.get(a, "") for a in ("class", "id", "role")).split()
    if tag in ("html", "body", "main"):
        return False
    return any(not OTHERWISE.search(name) and not NOISE.isdisjoint(re.sub("([a-z])([A-Z])", r"\1-\2", name).lower().replace("_", "-").split("-"))
               for name in names)


def read_blocks(page: str) -> list[Block]:
    """The page's blocks in order, those of dropped elements left out.  Unclosed and misnested tags are mended."""
    root = Element("", None)
    top, blocks, paths, at, size = root, [Block(root)], {}, 0, len(page)
    lowered = page.lower()
    ended = set()  # what a search has found to occur no more, so that broken pages take no longer

    def find(what: str, start: int) -> int:
        if what in ended:
            return size
        found = lowered.find(what, start)
        if found < 0:
            ended.add(what)
            return size
        return found

    def new_block() -> None:
        if blocks[-1].parts:
            blocks.append(Block(top))
        else:
            blocks[-1].parent, blocks[-1].linked = top, 0

    def close(element: Element) -> None:
        nonlocal top
        top = element.parent
        new_block()

    links = 0
    while at < size:
        begin = page.find("<", at)
        begin = size if begin < 0 else begin
        if begin > at and not top.dropped:
            text = html.unescape(page[at:begin])
            blocks[-1].parts.append(text)
            blocks[-1].linked += len(text.strip()) if links else 0
        if begin == size:
            break
        if page.startswith("<!--", begin):
            at = find("-->", begin + 4) + 3
            continue
        name = TAG_NAME.match(page, begin + 1)
        if not name:
            if page[begin + 1:begin + 2] in ("!", "?", "/"):
                at = find(">", begin + 1) + 1
            else:  # a sign, not a tag
                if not top.dropped:
                    blocks[-1].parts.append("<")
                at = begin + 1
            continue
        end = TAG_END.match(page, name.end())
        at = end.end() if end else find(">", name.end()) + 1
        tag = name[0].lower()
        if tag[0] == "/":
            tag = tag[1:]
            links = 0 if tag == "a" else links
            if tag not in INLINE or top.tag == tag:
                element = top
                while element.parent and element.tag != tag:
                    element = element.parent
                if element.parent:
                    close(element)
                else:
                    new_block()
            continue
        attributes = {k.lower(): v.strip("\"'") for k, v in ATTRIBUTE.findall(page, name.end(), at - 1)} if at - name.end() > 1 else {}
        noise = bool(attributes) and _is_noise(tag, attributes)
        if tag in INLINE and (not noise or tag in VOID):
            if tag == "a":
                links = 1
            elif tag == "br" and not top.dropped:
                blocks[-1].parts.append(" ")
            continue
        # A block element ends an open paragraph, and a list item or cell the one before it.
        if top.tag == "p" or (top.tag in HEADINGS and tag in HEADINGS):
            close(top)
        if tag in ENDED_BY:
            ends, within = ENDED_BY[tag]
            element, last = top, None
            while element.parent and element.tag not in within:
                last = element if element.tag in ends else last
                element = element.parent
            if last:
                close(last)
        if tag in VOID:
            new_block()
            continue
        if tag in RAW:
            closing = find(f"</{tag}", at)
            at = find(">", closing) + 1
            new_block()
            continue
        if top.depth == DEEPEST:
            top = top.parent
        # An article's own header has its title.
        dropped = top.dropped or (tag != "header" or not top.in_article) and (tag in DROPPED or noise)
        label = (top.path, tag, attributes.get("class", "").lower())
        top = Element(tag, top, paths.setdefault(label, len(paths) + 1), dropped, top.in_article or tag == "article", top.depth + 1)
        new_block()
    return [b for b in blocks if b.text()]


def _upwards(element: Element | None):
    while element:
        yield element
        element = element.parent


def path_scores(paths: list[int], lengths: list[int], signs: list[int]) -> np.ndarray:
    """Each block's smoothed text-to-path ratio times its smoothed punctuation-to-path ratio."""
    _, which = np.unique(paths, return_inverse=True)
    blocks = np.bincount(which)
    ratios = [(np.bincount(which, weights=x) / blocks)[which] for x in (lengths, signs)]
    around = np.convolve(np.ones(len(which)), SMOOTHING, "full")[2:-2]
    length, sign = (np.convolve(r, SMOOTHING, "full")[2:-2] / around for r in ratios)
    return length * (sign + 0.1)


def main_text(page: str) -> str:
    """The article's blocks, one on each line; empty if the page has none."""
    blocks = read_blocks(page)
    texts = [b.text() for b in blocks]
    if not blocks:
        return ""
    own = [max(len(t) - b.linked, 0) for t, b in zip(texts, blocks)]
    scores = path_scores([b.parent.path for b in blocks], own, [len(PUNCTUATION.findall(t)) if n else 0 for t, n in zip(texts, own)])
    content = scores >= min(THRESHOLD * scores.std(), scores.max())
    weight = defaultdict(float)
    for block, size, good in zip(blocks, own, content):
        for element in _upwards(block.parent):
            weight[element] += size * bool(good)
    whole = sum(size for size, good in zip(own, content) if good)
    marked = [e for e in weight if e.tag == "article" and not e.parent.in_article] or [e for e in weight if e.tag == "main"]
    article = max(marked, key=weight.get, default=None)
    if article and (len(marked) == 1 or weight[article] >= MARKED_SHARE * whole):
        return "\n".join(t for t, b in zip(texts, blocks) if article in _upwards(b.parent))
    titled = {e for b in blocks if b.parent.tag == "h1" for e in _upwards(b.parent)} or set(weight)
    article = max((e for e in titled if weight[e] >= ARTICLE_SHARE * whole), key=lambda e: e.depth)
    kept = []
    for text, block in zip(texts, blocks):
        around = list(_upwards(block.parent))
        if article in around:
            part = around[max(around.index(article) - 1, 0)]
            if weight[part] or (part.tag in TEXT_LEVEL and block.linked < len(text) / 2):
                kept.append(text)
    return "\n".join(kept)


@pandas_udf(StringType())
def extracted(pages: pd.Series) -> pd.Series:
    return pages.map(lambda page: main_text(page or ""))


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``text``, the page's main text, and ``n_chars``, its length; null pages have an empty text."""
    return pages.withColumn("text", extracted("html")).withColumn("n_chars", F.length("text").cast("long")).drop("html")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_input(spark, tables_dir, "pages").select("page_id", "url", "html"))
