"""Main text of web pages by composite text density.

Every element gets a density: its characters per tag, raised where little of its text lies in links.  The element
whose children have the largest sum of densities holds the article.  Elements off that subtree are taken in as well
if they are at least as dense as the thinnest element between the subtree and the body, so an article in several
parts stays whole.  Page furniture that tags, roles or class names give away is left out before counting, unless a
name or form turns out to hold the article.  Inside the article a name alone is not enough: headings, inline texts and
elements whose names say anything beside furniture stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DROPPED_TAGS = frozenset(
    "head script style noscript template nav header footer aside button select option textarea input label dialog menu "
    "iframe object embed svg canvas audio video map datalist title meta link".split()
)
DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search alert alertdialog dialog menu menubar toolbar".split())
DROPPED_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising adsense banner sponsor sponsored promo promotion nav navbar navigation "
    "menu breadcrumb breadcrumbs header masthead footer sidebar aside related recommended recommendations comment comments "
    "disqus respond reply replies discussion cookie cookies consent gdpr notice notification alert popup modal overlay newsletter "
    "subscribe subscription signup login share sharing social toolbar pagination pager widget skip hidden".split()
)
# Names of texts that may be longer than the article and yet are not it.
OTHER_TEXTS = frozenset(
    "related recommended recommendations comment comments disqus respond reply replies discussion ad ads adv advert adverts advertisement "
    "advertising adsense sponsor sponsored promo promotion cookie cookies consent gdpr newsletter".split()
)
# Words that name the form or place of an element and not its subject.
FRAME_WORDS = frozenset(
    "area article bar block body bottom box button buttons col column container content entry fixed form global group header icon icons id inner "
    "item items label left link links list main module outer page panel post primary right row secondary section site slot sticky text title "
    "top unit wrap wrapper".split()
)
# Elements that can be furniture by their name inside an article.
FRAME_TAGS = frozenset("div section ul ol dl table form figure p".split())
BLOCK_TAGS = frozenset(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html li main "
    "ol p pre section summary table tbody td tfoot th thead tr ul caption".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# What an opening tag closes, if it is open within the nearest of the containers after it.
CLOSED_BY = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"}),
}
_NAME = re.compile(r"[a-z]+")


class Element:
    """A node of the page tree; ``parts`` are texts and child elements in page order.

    ``hard`` marks furniture by tag or role.  ``names`` hint at furniture; they are ``plain`` if they say so even inside an
    article.
    """

    __slots__ = ("tag", "parent", "parts", "dropped", "names", "plain", "hard", "chars", "tags", "link_chars", "link_tags", "density", "sum")

    def __init__(self, tag: str, parent: Element | None, dropped: bool = False, names: frozenset[str] = frozenset(), plain: bool = True):
        self.tag, self.parent, self.dropped, self.names, self.plain = tag, parent, dropped, names, plain
        self.hard = dropped
        self.parts: list[str | Element] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.sum = 0.0

    def children(self) -> Iterator[Element]:
        return (x for x in self.parts if not isinstance(x, str) and not x.dropped)


def _furniture(tag: str, attributes: list[tuple[str, str | None]]) -> bool:
    if tag in DROPPED_TAGS:
        return True
    if tag in ("html", "body", "main", "article"):
        return False
    for name, value in attributes:
        value = (value or "").lower()
        if name == "role" and value.strip() in DROPPED_ROLES or name == "hidden" or name == "aria-hidden" and value == "true":
            return True
        if name == "style" and "display:none" in value.replace(" ", ""):
            return True
    return False


def _furniture_names(tag: str, attributes: list[tuple[str, str | None]]) -> tuple[frozenset[str], bool]:
    """Names that hint at furniture but may also stand on a wrapper of the article, and whether they are plain.

    ``no-sidebar`` gives ``-sidebar``.  Names are plain if a class or id names furniture and nothing else, as ``ad-box``
    does and ``share-price`` does not.
    """
    if tag in ("html", "body", "main", "article"):
        return frozenset(), False
    labels = [_NAME.findall(x) for name, value in attributes if name in ("class", "id") for x in (value or "").lower().split()]
    found = {"-" * (i > 0) + x for label in labels for i, x in enumerate(label) if x in DROPPED_NAMES}
    plain = any(not DROPPED_NAMES.isdisjoint(label) and DROPPED_NAMES.union(FRAME_WORDS).issuperset(label) for label in labels)
    if tag == "form" or any(name == "role" and (value or "").strip().lower() == "form" for name, value in attributes):
        found.add("form")
        plain = True
    return frozenset(found), plain and tag in FRAME_TAGS


class PageTree(HTMLParser):
    """Builds the tree of a page, however broken its markup is."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("html", None)
        self.path = [self.root]
        self.places: dict[str, list[int]] = {}  # by tag, the places of its open elements in the path

    def _leave(self, place: int) -> None:
        while len(self.path) > place:
            self.places[self.path.pop().tag].pop()

    def _nearest(self, tags: Iterable[str]) -> int:
        return max((places[-1] for x in tags if (places := self.places.get(x))), default=0)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body") and not _furniture(tag, attrs):
            return
        if tag in BLOCK_TAGS:
            self._close({"p"}, BLOCK_TAGS - {"p"})
        if tag in CLOSED_BY:
            self._close(*CLOSED_BY[tag])
        if tag == "a":
            self._close({"a"}, BLOCK_TAGS)
        if self.path[-1].tag == "head" and tag in BLOCK_TAGS:
            self._leave(len(self.path) - 1)
        new = Element(tag, self.path[-1], _furniture(tag, attrs), *_furniture_names(tag, attrs))
        new.parent.parts.append(new)
        if tag not in VOID_TAGS:
            self.places.setdefault(tag, []).append(len(self.path))
            self.path.append(new)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("html", "body"):
            self._close({tag}, {"article", "main"} if tag in ("p", "a", "b", "i", "em", "span", "strong", "li") else set())

    def handle_data(self, data: str) -> None:
        self.path[-1].parts.append(data)

    def _close(self, tags: Iterable[str], limits: Iterable[str]) -> None:
        """Close the nearest open element of ``tags``, unless one of ``limits`` is nearer."""
        place = self._nearest(tags)
        if place > self._nearest(limits):
            self._leave(place)


def _in_order(root: Element) -> list[Element]:
    found, todo = [], [root]
    while todo:
        node = todo.pop()
        found.append(node)
        todo.extend(node.children())
    return found


def drop_named(root: Element) -> None:
    """Drop elements with furniture names, but for those that hold the page's article.

    That is its only ``article`` or ``main`` element or, without one, most of the text outside links.  Comments, adverts
    and the like do not count as text, unless the page has no other.
    """
    for others in (OTHER_TEXTS, frozenset()):
        nodes, todo = [], [root]
        while todo:
            node = todo.pop()
            nodes.append(node)
            todo.extend(x for x in node.children() if x.names.isdisjoint(others))
        held: dict[int, tuple[int, int]] = {}
        for node in reversed(nodes):
            inner = [held[id(x)] for x in node.children() if id(x) in held]
            chars = 0 if node.tag == "a" else sum(len("".join(x.split())) for x in node.parts if isinstance(x, str)) + sum(x[0] for x in inner)
            held[id(node)] = chars, (node.tag in ("article", "main")) + sum(x[1] for x in inner)
        if held[id(root)][0]:
            break
    whole, articles = held[id(root)]
    todo = [root]
    while todo:
        node = todo.pop()
        chars, inside = held.get(id(node), (0, 0))
        node.dropped = node.dropped or bool(node.names) and not (inside == 1 if articles == 1 else 2 * chars > whole)
        todo.extend(node.children() if not node.dropped else ())


def score_densities(root: Element) -> list[Element]:
    """Composite text density of every element and the sum over its children; parents come before children."""
    nodes = _in_order(root)
    for node in reversed(nodes):
        node.chars += sum(len(x) - x.count(" ") - x.count("\n") for x in node.parts if isinstance(x, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if node.parent is not None:
            node.parent.chars += node.chars
            node.parent.tags += node.tags + 1
            node.parent.link_chars += node.link_chars
            node.parent.link_tags += node.link_tags
    whole = max(root.chars, 1)
    for node in reversed(nodes):
        if node.chars:
            tags, links = max(node.tags, 1), max(node.link_tags, 1)
            other = max(node.chars - node.link_chars, 1)
            base = log(node.chars * node.link_chars / other + root.link_chars * node.chars / whole + e)
            adjusted = node.chars / max(node.link_chars, 1) * tags / links
            node.density = node.chars / tags * log(max(adjusted, 1.0)) / max(log(max(base, 1.0) + e - 1), 1.0)
        if node.parent is not None:
            node.parent.sum += node.density
    return nodes


def main_element(root: Element) -> tuple[Element, set[int]]:
    """The smallest element that holds every dense part of the page, widened to an enclosing article, and the parts' ids."""
    nodes = score_densities(root)
    densest: dict[int, Element] = {}
    for node in reversed(nodes):
        inner = [densest[id(x)] for x in node.children()]
        densest[id(node)] = max([node, *reversed(inner)], key=lambda x: x.sum or x.density)
    best = densest[id(root)]
    path, least = best, best.density
    while path.parent is not None:
        path = path.parent
        least = min(least, path.density)
    dense = {id(best), *(id(densest[id(x)]) for x in nodes if x.density >= least and x.density > 0)}
    held: dict[int, int] = {}
    for node in reversed(nodes):
        held[id(node)] = (id(node) in dense) + sum(held[id(x)] for x in node.children())
    common: Element | None = root
    while id(common) not in dense and (inner := next((x for x in common.children() if held[id(x)] == len(dense)), None)):
        common = inner
    up = common
    while up is not None and up.tag not in ("article", "main"):
        up = up.parent
    return up or common, dense | ({id(up)} if up is not None and up.tag == "article" else set())


def _link_list(node: Element) -> bool:
    return node.tag in ("ul", "ol", "div", "table", "p", "section") and node.link_tags >= 3 and node.link_chars >= 0.9 * node.chars


def main_text(html: str | None) -> str:
    """The article of a page: one line per block, white space within a block as one space."""
    if not html or not html.strip():
        return ""
    tree = PageTree()
    tree.feed(html)
    tree.close()
    blocks: list[list[str]] = [[]]
    drop_named(tree.root)
    article, dense = main_element(tree.root)
    todo: list[str | Element | None] = [article]
    inside: set[int] = set()
    while todo:
        part = todo.pop()
        if part is None:
            blocks.append([])
        elif isinstance(part, str):
            blocks[-1].append(part)
        elif part.tag == "br":
            blocks[-1].append(" ")
        elif id(part) in dense or id(part) in inside or not part.dropped and not _link_list(part):
            if id(part) in dense or id(part) in inside:
                inside.update(id(x) for x in part.parts if not isinstance(x, str) and (not x.dropped or x.names and not x.plain and not x.hard))
            inner = list(reversed(part.parts))
            if part.tag in BLOCK_TAGS:
                blocks.append([])
                inner.insert(0, None)
            todo.extend(inner)
    lines = (" ".join("".join(block).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def extract_pages(pages: DataFrame, html: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The ``keep`` columns, main ``text`` and its length ``n_chars`` of every row.

    Null, empty and unreadable pages give an empty text.  Repeated rows are extracted each.  Other columns are not
    read, so their names cannot clash.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                texts = [main_text(x.as_py()) for x in part.column(len(keep))]
                columns = [part.column(i) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], [*keep, "text", "n_chars"])

    schema = ", ".join(f"`{x}` {pages.schema[x].dataType.simpleString()}" for x in keep) + ", text string, n_chars long"
    return pages.select(*keep, F.col(html).cast("string")).mapInArrow(extract, schema)
