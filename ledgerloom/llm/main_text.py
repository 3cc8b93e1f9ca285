"""Extracts the article from web pages with boosted trees over the page's elements.

Each block element gets features: text and tags below it, links, depth, siblings, and the
words in its attributes. Trees fitted on rendered layouts score every element. Then the
page is decided from the top down: an element is kept only inside kept elements, and that
choice of subtrees wins whose text has the largest sum of scores.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.llm.boosted_trees import Tree, fit_trees, log_odds

# Elements that hold no text a reader sees as part of a page.
HIDDEN = frozenset("head title script style template noscript svg math canvas object iframe audio video "
                   "select textarea button datalist".split())
BLOCKS = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset "
                   "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol "
                   "p pre search section summary table tbody td tfoot th thead tr ul".split())
# Elements that can stand in a head. Any other ends it, and so does text.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
# An opening tag ends an open element of these kinds, up to the enclosing list or table.
CLOSES = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"),
          "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select")}

# Words in class, id and role attributes that tell what an element is for.
PAGE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright discussion disqus donate feedback footer form gdpr header login "
    "masthead menu modal nav navbar navigation newsletter notice notification pager pagination popup "
    "privacy promo promotion recommended related replies reply respond search share sharing sidebar signup "
    "skip social sponsor sponsored subscribe subscription tags toolbar trending warning widget".split())
ARTICLE_WORDS = frozenset("article articlebody blog body content entry main news post story text".split())
TAGS = ("p", "li", "nav", "footer", "header", "aside", "form", "article", "main", "section")


_HIDDEN_TAGS = re.compile(r"<(/?)(" + "|".join(sorted(HIDDEN)) + r")(?=[\s/>])", re.IGNORECASE)


def never_ended(html: str) -> set[tuple[int, int]]:
    """Line (from 1) and column (from 0) of the opening tags of hidden elements that have no end tag."""
    starts: dict[str, list[int]] = {}
    for found in _HIDDEN_TAGS.finditer(html):
        own = starts.setdefault(found[2].lower(), [])
        if not found[1]:
            own.append(found.start())
        elif own:
            own.pop()
    places, line, line_start, last = set(), 1, 0, 0
    for at in sorted(at for own in starts.values() for at in own):
        line += html.count("\n", last, at)
        line_start = max(line_start, html.rfind("\n", last, at) + 1)
        places.add((line, at - line_start))
        last = at
    return places


class Element:
    """A block element with the text that stands directly in it."""

    def __init__(self, tag: str, words: set[str], parent: Element | None):
        self.tag, self.parent, self.children = tag, parent, []
        self.page_words = len(words & PAGE_WORDS)
        self.article_words = len(words & ARTICLE_WORDS)
        self.depth = parent.depth + 1 if parent else 0
        self.texts: list[int] = []  # places of its texts in the page's list
        self.own = self.linked = self.tags = 0
        if parent:
            parent.children.append(self)


class Page(HTMLParser):
    """The block elements of a page in page order, and its texts with their elements.

    A hidden element lasts until its end tag or that of an element around it. One without an
    end tag of its own lasts no longer than until the next block element.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Element("html", set(), None)
        self.elements, self.texts = [self.root], []
        self.open: list[tuple[str, Element]] = [("html", self.root)]
        # Open hidden elements and the blocks within them, and whether the next block ends each.
        self.hidden: list[tuple[str, bool]] = []
        self.never_ended = never_ended(html)
        self.links, self.pending = 0, []
        self.feed(html)
        self.close()
        self.end_text()

    def end_text(self) -> None:
        text = " ".join("".join(self.pending).split())
        self.pending = []
        if text:
            element = self.open[-1][1]
            element.texts.append(len(self.texts))
            element.own += len(text)
            self.texts.append(text)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        while self.hidden and (self.hidden[-1][0] == "head" and tag not in IN_HEAD
                               or self.hidden[-1][1] and tag in BLOCKS):
            self.hidden.pop()
        if self.hidden or tag in HIDDEN:
            if tag in HIDDEN or tag in BLOCKS - EMPTY:
                self.hidden.append((tag, tag in HIDDEN and self.getpos() in self.never_ended))
            return
        self.open[-1][1].tags += 1
        if tag == "a":
            self.links += 1
        if tag == "br":
            self.pending.append(" ")
        if tag not in BLOCKS:
            return
        self.end_text()
        self.links = 0
        kinds, until = CLOSES.get(tag, ("", ""))
        self.shut(["p"], BLOCKS - {"p"})
        self.shut(kinds.split(), set(until.split()))
        if tag in EMPTY or tag in ("html", "body"):
            return
        words = {w for name, value in attrs if name in ("class", "id", "role", "itemprop")
                 for w in re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", value or "").lower())}
        element = Element(tag, words, self.open[-1][1])
        self.elements.append(element)
        self.open.append((tag, element))

    def shut(self, kinds: list[str], until: set[str]) -> None:
        """Closes the open elements from the nearest one of ``kinds``, if none of ``until`` is nearer."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in kinds:
                del self.open[i:]
                return
            if self.open[i][0] in until:
                return

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            inside = [i for i, (name, _) in enumerate(self.hidden) if name == tag]
            if inside:
                del self.hidden[inside[-1]:]
                return
            if all(name != tag for name, _ in self.open[1:]):
                return
            self.hidden.clear()
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in BLOCKS and tag not in ("html", "body"):
            self.end_text()
            self.shut([tag], set())

    def handle_data(self, data: str) -> None:
        if self.hidden and self.hidden[-1][0] == "head" and data.strip():
            self.hidden.pop()
        if not self.hidden:
            self.pending.append(data)
            if self.links:
                self.open[-1][1].linked += len(data)


def element_features(page: Page) -> np.ndarray:
    """One row of features for each element of a page."""
    below = {id(e): [e.own, e.linked, e.tags, len(e.texts)] for e in page.elements}
    for e in reversed(page.elements):
        if e.parent:
            for k, value in enumerate(below[id(e)]):
                below[id(e.parent)][k] += value
    whole = max(below[id(page.root)][0], 1)
    rows, around = [], {}
    for e in page.elements:
        text, linked, tags, texts = below[id(e)]
        up = e.parent
        siblings = up.children if up else [e]
        outer = around.get(id(up), (0, 0))
        around[id(e)] = words = (outer[0] + e.page_words + (e.tag in ("nav", "footer", "aside", "form")),
                                 outer[1] + e.article_words + (e.tag in ("article", "main")))
        beside = around.setdefault(("beside", id(up)), below[id(up)][0] if up else text)
        rows.append([text, text / (tags + 1), linked / max(text, 1), text / max(texts, 1), text / whole,
                     e.depth, len(siblings), text / max(beside, 1), e.page_words, e.article_words,
                     words[0], words[1], *(e.tag == tag for tag in TAGS), e.tag[0] == "h" and e.tag[1:].isdigit()])
    return np.array(rows, dtype=float)


def kept_texts(page: Page, scores: np.ndarray) -> list[str]:
    """The texts of the best consistent choice of elements, in page order."""
    gain = {id(e): float(s) * e.own for e, s in zip(page.elements, scores)}
    for e in reversed(page.elements):
        if e.parent and gain[id(e)] > 0:
            gain[id(e.parent)] += gain[id(e)]
    kept, chosen = {id(page.root)}, []
    for e, score in zip(page.elements, scores):
        if e is page.root:
            chosen += e.texts if score > 0 else []
        elif id(e.parent) in kept and gain[id(e)] > 0:
            kept.add(id(e))
            # Text directly in a container counts by the container's own score.
            chosen += e.texts if score > 0 or not e.children else []
    return [page.texts[i] for i in sorted(chosen)]


def rendered_layout(rng: random.Random) -> tuple[str, str]:
    """A made-up page in a random layout, and the same page with its article's elements
    marked by the attribute ``itemprop="keep"``; both have the same elements in the same order."""
    def words(least: int, most: int) -> str:
        return " ".join("".join(rng.choice("aeioubcdlmnprst") for _ in range(rng.randint(2, 9)))
                        for _ in range(rng.randint(least, most))).capitalize() + "."

    def some(parts: list[str], chance: float) -> str:
        return "".join(p for p in parts if rng.random() < chance)

    def box(names: str, inner: str, tags: str = "div section") -> str:
        name = rng.choice(names.split())
        return f'<{(t := rng.choice(tags.split()))} {rng.choice(("class", "id"))}="{name}">{inner}</{t}>'

    links = "".join(f'<li><a href="#">{words(1, 3)}</a></li>' for _ in range(rng.randint(2, 9)))
    menu = rng.choice([f"<nav><ul>{links}</ul></nav>", box("menu navbar main-menu site-nav", f"<ul>{links}</ul>")])
    head = rng.choice([f"<header>{words(1, 6)}{menu}</header>", f'{box("site-header masthead", words(1, 8))}{menu}', menu])
    notice = box("cookie-notice consent notice gdpr-banner notification", rng.choice([words(5, 30), f"<p>{words(5, 40)}</p>"]))
    advert = box("ad ads advert sponsored ad-banner promo", rng.choice([words(2, 25), f"<p>{words(3, 40)}</p>"]))
    side = box("sidebar widget related recommended", f"<h3>{words(1, 4)}</h3>" + rng.choice(
        [f"<ul>{links}</ul>", f"<p>{words(8, 60)}</p>"]), "aside aside div")
    form = f"<form>{words(1, 9)}<p>{words(2, 12)}</p><input></form>"
    remarks = "".join(box("comment reply", f"<p>{words(4, 70)}</p>", "div li article") for _ in range(rng.randint(1, 5)))
    remarks = box("comments discussion replies comment-list", f"<h3>{words(1, 3)}</h3>{remarks}")
    foot = rng.choice([f"<footer>{words(2, 14)}</footer>", f"<footer><p>{words(3, 30)}</p></footer>",
                       box("footer site-footer copyright", words(2, 20))])
    share = box("share social tags", f'<a href="#">{words(1, 2)}</a>' * 3)

    mark = ' itemprop="keep"'
    parts = [f"<h1{mark}>{words(2, 14)}</h1>"] * (rng.random() < 0.9)
    if parts and rng.random() < 0.25:
        parts = [f"<header{mark}>{parts[0]}</header>"]
    for _ in range(rng.randint(1, 9)):
        kind = rng.random()
        parts.append(f"<p{mark}>{words(1, 120)}</p>" if kind < 0.75 else
                     f"<h2{mark}>{words(1, 6)}</h2>" if kind < 0.83 else
                     f"<ul{mark}>" + f"<li{mark}>{words(1, 20)}</li>" * rng.randint(1, 4) + "</ul>" if kind < 0.9 else
                     f"<blockquote{mark}>{words(4, 40)}</blockquote>" if kind < 0.95 else
                     f"<table{mark}><tr{mark}><td{mark}>{words(1, 5)}</td><td{mark}>{words(1, 5)}</td></tr></table>")
    if rng.random() < 0.3:
        parts.insert(rng.randint(1, len(parts)), rng.choice([advert, share, side, form]))
    tag, name = rng.choice([("article", ""), ("article", ""), ("main", ""), ("div", "content"), ("div", "post-body"),
                            ("div", "entry-content"), ("section", "story"), ("div", "article-text"), ("div", "")])
    body = f'<{tag}{mark} class="{name}">{"".join(parts)}{some([share, form], 0.15)}</{tag}>'
    if rng.random() < 0.3:
        body = f"<div{mark}>{body}{some([side, remarks], 0.5)}</div>"
    page = (some([notice], 0.3) + (head if rng.random() < 0.9 else "") + some([advert, side], 0.35) + body
            + some([remarks, side, form, advert, notice], 0.3) + (foot if rng.random() < 0.9 else ""))
    return page.replace(mark, ""), page


@cache
def layout_trees(layouts: int = 400) -> list[Tree]:
    """Trees that tell elements of an article from the rest of a page. No labelled pages are
    needed: they are fitted on ``layouts`` pages rendered with known roles."""
    rng = random.Random(7)
    features, labels = [], []
    for _ in range(layouts):
        plain, marked = rendered_layout(rng)
        features.append(element_features(Page(plain))[1:])
        labels += re.findall(r'<(?:' + "|".join(BLOCKS) + r')\b([^>]*)>', marked)
    return fit_trees(np.concatenate(features), np.array(["keep" in a for a in labels], dtype=float),
                     trees=40, depth=4)


def main_text(html: Column, trees: list[Tree] | None = None) -> Column:
    """The article's text of each whole page, its blocks joined by line feeds.

    White space within a block, line breaks included, becomes one space. A null or empty page, and one
    without an article, gives an empty text. Pages that are cut off or leave elements open
    are read as far as they go.
    """
    trees = trees or layout_trees()

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            read = [Page(html or "") for html in pages]
            features = [element_features(page) for page in read]
            scores = log_odds(trees, np.concatenate(features)) if read else []
            ends = np.cumsum([len(f) for f in features])
            yield pd.Series(["\n".join(kept_texts(page, scores[end - len(f):end]))
                             for page, f, end in zip(read, features, ends)], dtype=object)

    return extract(html)
