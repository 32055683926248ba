"""Main text of web pages, by a tree-structured graphical model over the DOM.

Every element is content or not. What it looks like (tag, words in its class, id and
role, amount of text, share of links) speaks for one or the other, and so does its
parent: a potential connects each element with the one around it, closer for a paragraph
or list item than for a box of its own. Messages pass once from the leaves up and once
from the root down, which gives every element's exact probability; text belongs to the
element right around it. Text right inside the body counts as an element of its own.

All potentials are counts over labelled pages, with pseudo-counts. ``page_examples``
has a small labelled set of common layouts; ``fit`` takes any other.

Scripts, styles and other elements that never show are dropped while parsing. A null
page counts as empty; one without content gives an empty text. A page without markup is
all text. Repeated rows each get their text.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.page_examples import LABELLED_PAGES

TOKEN = re.compile(r"<!--.*?(?:-->|$)|<!\[CDATA\[.*?\]\]>|<[!?][^>]*>"
                   r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"(?=[\s/>])|'[^']*'(?=[\s/>])|[\"'])*+)>", re.S)
ATTRIBUTES = re.compile(r"(?:^|\s)(?:class|id|role|aria-label)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
HIDDEN = {"script", "style", "noscript", "template", "svg", "iframe", "head", "title", "textarea", "select", "button",
          "object", "canvas", "annotation", "annotation-xml"}
#: Elements without markup inside, and where each ends.
RAW = {tag: re.compile(f"</{tag}(?=[\\s/>])", re.I) for tag in (
    "script", "style", "textarea", "title", "iframe", "noscript")}
EMPTY = {"br", "hr", "img", "input", "meta", "link", "wbr", "source", "area", "base", "col", "embed", "param", "track"}
INLINE = {"a", "b", "i", "em", "strong", "span", "u", "s", "small", "sub", "sup", "code", "abbr", "cite", "q", "mark",
          "time", "font", "big", "kbd", "var", "samp", "tt", "ins", "del", "label", "bdi", "bdo", "dfn", "data", "wbr",
          "math", "semantics", "annotation", "annotation-xml", "mrow", "mi", "mn", "mo", "ms", "mtext", "mspace", "msup",
          "msub", "msubsup", "mfrac", "msqrt", "mroot", "mover", "munder", "munderover", "mmultiscripts", "mprescripts",
          "mstyle", "mpadded", "mphantom", "menclose", "merror", "mtable", "mtr", "mtd"}
CLOSED_BY_BLOCK = {"p"}
SAME_LEVEL = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
              "th": {"td", "th"}, "option": {"option"}}
#: Elements around the whole page. Text right inside them becomes a ``text`` element.
FRAMES = {"html", "body"}
#: Elements that a page is laid out with. Others nearly always belong with what's around them.
BOXES = {"div", "section", "nav", "aside", "header", "footer", "main", "article", "form", "table", "tbody", "tr", "td"}
LIMITS = {"ul", "ol", "dl", "table", "body", "html"}

#: Words of class, id and role, and what they say about an element.
HINTS = {
    "menu": "nav|menu|breadcrumb|toolbar|pagination|pager|tabs|skip|toc",
    "edge": "header|masthead|banner|footer|foot|copyright|colophon|legal|logo",
    "side": "side|aside|rail|widget|related|recommend|trending|popular|more-|promo|share|social|tags",
    "notice": "cookie|consent|notice|alert|gdpr|popup|modal|newsletter|subscribe|signup|paywall|overlay",
    "advert": r"(?:^|[\s_-])ads?(?:$|[\s_-])|advert|sponsor|dfp|taboola|outbrain",
    "comments": "comment|disqus|repl(?:y|ies)|discussion|reader|response",
    "form": "form|login|search|contact",
    "content": "article|content|post|entry|story|main|body|text|prose",
}
HINT = {name: re.compile(words, re.I) for name, words in HINTS.items()}
#: Features other than hints depend on each other, so each counts for less than it says.
MUTED = 0.7
RIGHTS = re.compile(r"©|\bcopyright\b|all rights reserved", re.I)
MARK = re.compile(r"\bmain-text\b")


@dataclass(slots=True)
class Element:
    """An element: its parent's index, tag, attribute words, and the pieces of text right inside it."""

    parent: int
    tag: str
    words: str = ""
    chars: int = 0
    linked: int = 0
    marks: int = 0
    rights: bool = False


@dataclass(slots=True)
class Page:
    elements: list[Element] = field(default_factory=lambda: [Element(-1, "html")])
    #: (element, text) in page order; element -1 is a break between blocks.
    pieces: list[tuple[int, str]] = field(default_factory=list)


def parse(source: str) -> Page:
    """Elements and texts of a page. Inline elements belong to the block around them."""
    page, stack, links, hidden, at = Page(), [(0, "html")], 0, 0, 0
    loose = 0

    def end_block() -> None:
        nonlocal loose
        page.pieces.append((-1, ""))
        loose = 0

    def close(position: int) -> None:
        nonlocal links, hidden
        for index, tag in stack[position:]:
            links -= tag == "a"
            hidden -= tag in HIDDEN
            if tag not in INLINE:
                end_block()
        del stack[position:]

    def add(text: str) -> None:
        nonlocal loose
        if hidden or not text:
            return
        if text.isspace():
            page.pieces.append((loose or stack[-1][0], " "))
            return
        text = html.unescape(text)
        index = stack[-1][0]
        if page.elements[index].tag in FRAMES:
            if not loose:
                page.elements.append(Element(index, "text"))
                loose = len(page.elements) - 1
            index = loose
        element = page.elements[index]
        element.chars += len(text)
        element.linked += len(text) if links else 0
        element.rights |= len(text) < 200 and RIGHTS.search(text) is not None
        element.marks += sum(map(text.count, ".,!?"))
        page.pieces.append((index, text))

    while match := TOKEN.search(source, at):
        closing, tag = match[1], (match[2] or "").lower()
        add(source[at:match.start()])
        at = match.end()
        if not tag:
            continue
        if closing:
            for position in range(len(stack) - 1, 0, -1):
                if stack[position][1] == tag:
                    close(position)
                    break
                if stack[position][1] in LIMITS and tag not in LIMITS and tag not in {"div", "section", "article", "main"}:
                    break
            continue
        if tag in EMPTY:
            add(" ")
            if tag == "hr":
                end_block()
            continue
        if tag == "html":
            continue
        if tag not in INLINE:
            ends = SAME_LEVEL.get(tag, set()) | CLOSED_BY_BLOCK | ({"head"} if tag == "body" else set())
            for position in range(len(stack) - 1, 0, -1):
                if stack[position][1] in ends:
                    close(position)
                    break
                if stack[position][1] not in INLINE:
                    break
        index = stack[-1][0]
        if tag not in INLINE:
            end_block()
            words = " ".join(v.strip("\"'") for v in ATTRIBUTES.findall(match[3])) if match[3] else ""
            page.elements.append(Element(index, tag, words))
            index = len(page.elements) - 1
        links += tag == "a"
        hidden += tag in HIDDEN
        stack.append((index, tag))
        if tag in RAW:
            end = RAW[tag].search(source, at)
            at = end.start() if end else len(source)
    add(source[at:])
    return page


def looks(element: Element) -> list[str]:
    """What an element looks like, as names of features."""
    out = [f"tag:{element.tag}", f"size:{min(6, element.chars.bit_length() // 2)}"]
    if element.words:
        out += [f"hint:{name}" for name, words in HINT.items() if words.search(element.words)]
    if element.chars:
        links = f"links:{4 * element.linked // element.chars}"
        out += [links, f"box:{links}"] if element.tag in BOXES else [links]
        if element.rights:
            out.append("rights")
        out.append(f"marks:{min(3, element.marks.bit_length())}")
    return out


def bond(page: Page, element: Element) -> str:
    """Which potential connects an element with its parent."""
    return "frame" if page.elements[element.parent].tag in FRAMES else "box" if element.tag in BOXES else "flow"


class Model:
    """Log potentials: of each feature, and of an element's label given its parent's."""

    def __init__(self, pages: list[tuple[Page, list[bool]]]):
        seen = [Counter(), Counter()]
        labels = [1, 1]
        pairs = {kind: [[1.0, 1.0], [1.0, 1.0]] for kind in ("frame", "box", "flow")}
        for page, truth in pages:
            for element, label in zip(page.elements, truth):
                labels[label] += 1
                seen[label].update(looks(element))
                if element.parent >= 0:
                    pairs[bond(page, element)][truth[element.parent]][label] += 1
        names = seen[0].keys() | seen[1].keys()
        share = lambda name, label: (seen[label][name] + 0.3) / (labels[label] + 0.6)
        self.says = {n: (1.0 if n.startswith("hint:") else MUTED) * math.log(share(n, 1) / share(n, 0)) for n in names}
        self.bonds = {kind: [x / sum(row) for row in rows for x in row] for kind, rows in pairs.items()}

    def content(self, page: Page) -> list[float]:
        """Each element's probability of being content: sum-product over the tree.

        Messages are odds of content. Parents come before their children in the list.
        """
        own = [math.exp(max(-30.0, min(30.0, sum(self.says.get(f, 0.0) for f in looks(e))))) for e in page.elements]
        bonds = [self.bonds[bond(page, e)] for e in page.elements]
        up, total = [1.0] * len(own), list(own)
        for i in range(len(own) - 1, 0, -1):
            nn, ny, yn, yy = bonds[i]
            up[i] = (yn + yy * total[i]) / (nn + ny * total[i])
            parent = page.elements[i].parent
            total[parent] = min(1e60, max(1e-60, total[parent] * up[i]))
        for i in range(1, len(own)):
            nn, ny, yn, yy = bonds[i]
            rest = total[page.elements[i].parent] / up[i]
            total[i] = min(1e60, max(1e-60, total[i] * (ny + yy * rest) / (nn + yn * rest)))
        return [t / (1 + t) for t in total]


def fit(sources: list[str]) -> Model:
    """A model from pages whose content elements carry the class ``main-text``; what's inside them is content too."""
    pages = []
    for source in sources:
        page = parse(source)
        truth: list[bool] = []
        for element in page.elements:
            marked = MARK.search(element.words) is not None
            element.words = MARK.sub("", element.words).strip()
            truth.append(marked or element.parent >= 0 and truth[element.parent] and "not-text" not in element.words)
            element.words = element.words.replace("not-text", "").strip()
        pages.append((page, truth))
    return Model(pages)


def main_text(model: Model, source: str | None) -> str:
    """The page's content blocks, each on a line of its own."""
    page = parse(source or "")
    keep = [p > 0.5 for p in model.content(page)]
    blocks: list[list[str]] = [[]]
    for element, text in page.pieces:
        if element < 0:
            blocks.append([])
        elif keep[element]:
            blocks[-1].append(text)
    lines = (" ".join("".join(b).split()) for b in blocks if b)
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame, labelled: list[str] = LABELLED_PAGES) -> DataFrame:
    """Per page: page_id, url, text and n_chars."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = fit(labelled)
        for sources in batches:
            yield pd.Series([main_text(model, s) for s in sources], dtype=object)

    return pages.select("page_id", "url", extract("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
