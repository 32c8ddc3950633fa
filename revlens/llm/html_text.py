"""Main text of web pages by composite text density.

Every node of the document tree gets its characters per tag, lowered where much
of the text is link text.  A node's sum is the total density of its children.
The node with the largest sum among those at least as dense as the thinnest
node between it and the body holds the article; an enclosing ``article`` or
``main`` element widens it to the whole article.  Without one, it is widened to
the text and headings beside it, such as further sections.

Menus, page headers, footers, sidebars, notices, adverts, forms, reader
comments, scripts and styles are left out; a form that wraps the article or
most of the page's text is not.  A null or empty page, or one
without text, gives an empty string.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
SKIPPED = frozenset(
    "script style noscript template iframe object svg canvas head title nav footer aside "
    "button select textarea dialog menu".split()
)
BLOCKS = frozenset(
    "address article blockquote body dd details div dl dt figcaption figure h1 h2 h3 h4 h5 h6 "
    "header hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
BOILERPLATE = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disqus footer header menu nav navbar navigation newsletter notice popup promo "
    "related replies share sharing sidebar social sponsor sponsored subscribe widget".split()
)
# Words that say where or how boilerplate stands, as in "site-footer" and "comment-list".
PLACES = frozenset(
    "area bar block bottom box buttons container global left links list main page posts primary right secondary "
    "section site slot top unit wrap wrapper".split()
)
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert".split())
# An opening tag of the key closes an open element of the value.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}}
# The end tag of the head may be left out: anything but these tags ends it.
HEAD_CONTENT = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
CLOSES |= {"td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Text beside the densest node has at least this share of the page's plain characters per tag.
TEXT_SHARE = 1 / 3
_SPACE = re.compile(r"\s+")
_NAME_PART = re.compile(r"[a-z]+")


@dataclass(eq=False)
class Node:
    """An element with its children in page order; strings are text."""

    tag: str
    parent: Node | None = None
    skipped: bool = False
    children: list = field(default_factory=list)
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    density: float = 0.0
    total: float = 0.0


def _is_boilerplate(tag: str, attrs: dict[str, str | None], parent: Node) -> bool:
    if tag in SKIPPED or "hidden" in attrs or attrs.get("role") in ROLES:
        return True
    if tag in ("html", "body", "article", "main"):
        return False
    if tag == "header":
        return not _within(parent, ("article", "main"))
    names = f"{attrs.get('class') or ''} {attrs.get('id') or ''}".lower().split()
    return any(_names_boilerplate(set(_NAME_PART.findall(name))) for name in names)


def _names_boilerplate(parts: set[str]) -> bool:
    """Whether a class or id means boilerplate itself, unlike "has-sidebar" or "post-header"."""
    return not parts.isdisjoint(BOILERPLATE) and parts <= BOILERPLATE | PLACES


def _within(node: Node | None, tags: tuple[str, ...]) -> Node | None:
    while node is not None and node.tag not in tags:
        node = node.parent
    return node


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.open = Node("html")
        self.nodes = [self.root]

    def handle_starttag(self, tag, attrs):
        if tag == "body" or self.open.tag == "head" and tag not in HEAD_CONTENT:
            self._close_within({"head"}, frozenset())
        if tag in BLOCKS:
            self._close_within({"p"}, BLOCKS - {"p"})
        if tag in CLOSES:
            self._close_within(CLOSES[tag], {"ul", "ol", "dl", "table", "select"})
        skipped = self.open.skipped or _is_boilerplate(tag, dict(attrs), self.open)
        node = Node(tag, self.open, skipped)
        self.open.children.append(node)
        self.nodes.append(node)
        if tag not in VOID:
            self.open = node

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag not in VOID:
            self._close_within({tag}, frozenset() if tag in BLOCKS | SKIPPED or tag == "form" else BLOCKS)

    def handle_data(self, data):
        if self.open.tag == "head" and data.strip():
            self._close_within({"head"}, frozenset())
        if not self.open.skipped:
            self.open.children.append(data)

    def _close_within(self, tags, barrier):
        """Close the nearest open element of ``tags`` unless one of ``barrier`` encloses it."""
        node = self.open
        while node.parent is not None and node.tag not in tags:
            if node.tag in barrier:
                return
            node = node.parent
        if node.parent is not None:
            self.open = node.parent


def _skip_forms(nodes: list[Node]) -> None:
    """Skip forms, except one that wraps an article or most of the page's text."""
    if not any(n.tag == "form" for n in nodes):
        return
    chars, wraps = Counter(), set()
    for node in reversed(nodes):
        if not node.skipped:
            chars[node] += sum(len(c.strip()) for c in node.children if isinstance(c, str))
            chars[node.parent] += chars[node]
            if node.tag in ("article", "main") or node in wraps:
                wraps.add(node.parent)
    for node in nodes:
        small = node.tag == "form" and node not in wraps and 2 * chars[node] <= chars[nodes[0]]
        node.skipped |= small or (node.parent is not None and node.parent.skipped)


def _weigh(nodes: list[Node]) -> None:
    """Fill in counts, densities and sums; ``nodes`` lists parents before children."""
    for node in reversed(nodes):
        if node.skipped:
            continue
        node.chars += sum(len(_SPACE.sub(" ", c)) for c in node.children if isinstance(c, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if node.parent is not None:
            node.parent.chars += node.chars
            node.parent.tags += node.tags + 1
            node.parent.link_chars += node.link_chars
            node.parent.link_tags += node.link_tags
    body = next((n for n in nodes if n.tag == "body"), nodes[0])
    body_share = body.link_chars / max(body.chars, 1)
    for node in nodes:
        if node.chars and not node.skipped:
            chars, tags = node.chars, max(node.tags, 1)
            links, link_tags = max(node.link_chars, 1), max(node.link_tags, 1)
            plain = max(chars - node.link_chars, 1)
            base = math.log(chars * node.link_chars / plain + body_share * chars + math.e)
            ratio = chars / links * tags / link_tags
            node.density = chars / tags * math.log(max(ratio, 1.0) + 1e-9) / max(math.log(base + 1), 1e-9)
            node.density = max(node.density, 0.0)
            if node.parent is not None:
                node.parent.total += node.density


def _plain_per_tag(node: Node) -> float:
    return (node.chars - node.link_chars) / max(node.tags, 1)


def _is_text(part: Node | str, least: float) -> bool:
    """Whether a part of the page is running text rather than a menu or a notice."""
    if isinstance(part, str):
        return len(part.strip()) >= max(least, 1)
    return not part.skipped and 2 * part.link_chars < part.chars and _plain_per_tag(part) >= least


def _is_menu(part: Node | str) -> bool:
    return isinstance(part, Node) and part.tag in BLOCKS and 2 * part.link_chars > part.chars


def _widened(best: Node, body: Node) -> Node:
    """The highest node with text or headings beside ``best``, without what surrounds them."""
    least = TEXT_SHARE * min(_plain_per_tag(best), _plain_per_tag(body))
    top = node = best
    while node is not body and node.parent is not None:
        inner, node = node, node.parent
        parts = node.children
        texts = [i for i, part in enumerate(parts) if part is inner or _is_text(part, least)]
        first = start = texts[0]
        while start > 0 and (
            not parts[start - 1].strip()
            if isinstance(parts[start - 1], str)
            else parts[start - 1].tag in HEADINGS and not parts[start - 1].skipped
        ):
            start -= 1
            if isinstance(parts[start], Node):
                first = start
        if len(texts) > 1 or first < texts[0]:
            top = node
        node.children = [p for p in parts[first : texts[-1] + 1] if p is inner or not _is_menu(p)]
    return top


def _main_node(nodes: list[Node]) -> Node:
    body = next((n for n in nodes if n.tag == "body"), nodes[0])
    dense = [n for n in nodes if not n.skipped and n.tag not in ("html", "body")]
    for best in sorted(dense, key=lambda n: -n.total)[:1]:
        threshold, node = best.density, best
        while node.parent is not None and node is not body:
            node = node.parent
            threshold = min(threshold, node.density)
        best = max((n for n in dense if n.density >= threshold), key=lambda n: n.total, default=best)
        whole = _within(best, ("article", "main"))
        if whole is not None:
            return whole
        if best.total > 0 and best.tag not in ("p", "li", "h1", "h2", "h3", "blockquote", "b", "span"):
            return _widened(best, body)
    return next((n for n in nodes if n.tag in ("article", "main") and not n.skipped), body)


def _blocks(top: Node) -> list[str]:
    """Text of every block under ``top`` in page order, white space collapsed."""
    blocks, current, stack = [], [], [iter(top.children)]
    edges = [True]

    def finish():
        text = _SPACE.sub(" ", "".join(current)).strip()
        if text:
            blocks.append(text)
        current.clear()

    while stack:
        child = next(stack[-1], None)
        if child is None:
            stack.pop()
            if edges.pop():
                finish()
        elif isinstance(child, str):
            current.append(child)
        elif child.tag == "br":
            current.append(" ")
        elif not child.skipped:
            if child.tag in BLOCKS:
                finish()
            stack.append(iter(child.children))
            edges.append(child.tag in BLOCKS)
    return blocks


def main_text(html: str | None) -> str:
    """The article of one page, one line per block."""
    if not html:
        return ""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    _skip_forms(builder.nodes)
    _weigh(builder.nodes)
    return "\n".join(_blocks(_main_node(builder.nodes)))


@F.pandas_udf(StringType())
def _main_text_udf(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def extract_main_text(html: Column) -> Column:
    """The main text of a column of whole pages."""
    return _main_text_udf(html)
