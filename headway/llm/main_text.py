"""Main text of web pages by composite text density.

A page is parsed into its element tree.  Every node has a text density, its
characters for each tag below it, adjusted for links: characters that lie inside
anchors count against it, the more so where the page as a whole has few links.
The sum of a node's children's densities is largest where much prose lies side by
side, and that node leads to the article.  On the path from it up to the body, nodes no
less dense than the body are taken whole.  Of the others, what lies beside the path
joins the article if it is prose of its own: a heading, a first paragraph, a further section.

Scripts and the like are left out before the densities are taken.  So are menus,
forms, comments and other parts that an element, role, class or id tells to lie beside
the article, unless they turn out to lie around it: a layout may be named for its
sidebar, and a form may span the page.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from headway.llm.words import add_columns

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never part of an article.
DROPPED = frozenset("title script style noscript template iframe object svg canvas button select textarea label".split())
#: Elements that lie beside an article, or around it on some pages.
BESIDE = frozenset("head nav footer aside form dialog menu".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that hold running text.
PROSE = HEADINGS | frozenset("p blockquote pre li dd td figcaption".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "html body main article section header div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table caption "
    "thead tbody tfoot tr td th figure figcaption address details summary hr center".split()
)
#: Words of a class, id or role that name such parts on pages built of plain elements.
NOT_PROSE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|menu|nav|navbar|navigation|newsletter|"
    r"notice|pagination|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Names and elements of parts with prose of their own, which may be longer than a short article.
OWN_PROSE = re.compile(r"(?:^|[\s_-])(?:comments?|consent|cookies?|disqus|footer|notice|replies)(?:$|[\s_-])", re.IGNORECASE)
OWN_PROSE_TAGS = frozenset("nav footer aside header dialog menu".split())
#: How many times the prose outside all parts one must hold to be taken for the page's text, and one with prose of its own.
AROUND, AROUND_OWN = 1, 10


class Node:
    """An element: its text pieces and children in page order, and totals over all it holds.

    ``beside`` tells that it seems to lie beside the article, ``names`` by which class, id and role.
    """

    __slots__ = ("beside", "block", "chars", "children", "density", "dropped", "link_chars", "link_tags", "names", "parent", "parts", "tag", "tags")

    def __init__(self, tag: str, parent: Node | None, dropped: bool = False, beside: bool = False, names: str = ""):
        self.tag, self.parent, self.dropped, self.beside, self.names = tag, parent, dropped, beside, names
        self.block = self if parent is None or tag in BLOCKS or tag in DROPPED or tag in BESIDE else parent.block  # the nearest that is one
        self.parts, self.children = [], []
        self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.density = 0.0


class TreeBuilder(HTMLParser):
    """Builds the element tree, closing what authors leave open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None)
        self.open = Counter()  # elements around the place reached, by tag

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body"):
            return
        if tag in BLOCKS:  # a paragraph, and what is open inside it, ends where the next block begins
            node = self.at.block
            if node.tag == "p" or node.tag == tag == "li":
                self.close_to(node)
        told_by = ("class", "role") if tag in HEADINGS else ("class", "id", "role")  # a heading's id repeats its words
        names = " ".join(v for k, v in attrs if v and k in told_by)
        apart = tag == "header" and not self.open["article"] and not self.open["main"]
        beside = tag in BESIDE or apart or bool(names) and tag != "main" and bool(NOT_PROSE.search(names))
        node = Node(tag, self.at, tag in DROPPED, beside and tag != "article", names if beside else "")
        self.at.parts.append(node)
        self.at.children.append(node)
        if tag not in VOID:
            self.at = node
            self.open[tag] += 1

    def close_to(self, node: Node) -> None:
        """Ends an open element and all inside it."""
        while self.at is not node.parent:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if self.open[tag]:
            node = self.at
            while node.tag != tag:
                node = node.parent
            self.close_to(node)

    def handle_data(self, data):
        self.at.parts.append(data)


def drop_parts_beside(root: Node) -> None:
    """Drops the parts that lie beside the article and keeps those around it.

    Around it lie parts that hold a main or article element.  Where no such element
    tells, it is the part with more prose than all that lies outside such parts.  What
    is kept is judged by the same rule inside.  Prose is text outside links.
    """
    nodes = in_page_order(root)
    prose, holds = {}, {}

    def own_prose(node):
        return node.tag in OWN_PROSE_TAGS or bool(OWN_PROSE.search(node.names))

    for node in reversed(nodes):
        kids = [c for c in node.children if not c.dropped]
        own = sum(len("".join(p.split())) for p in node.parts if isinstance(p, str))
        prose[node] = 0 if node.tag == "a" else own + sum(prose[c] for c in kids)
        # An article named as a comment or teaser is none.
        holds[node] = prose[node] > 0 and (node.tag == "main" or node.tag == "article" and not node.names) or any(holds[c] for c in kids)
    pages = [(root, "")]
    while pages:
        page, within = pages.pop()
        parts, inside, told = [], 0, False
        stack = [(c, within) for c in page.children if not c.dropped]
        while stack:
            node, within = stack.pop()
            if node.beside:
                parts.append((node, within))
                inside += prose[node]
            else:
                if node.tag in ("article", "main") and within != "article" and holds[node]:
                    within, told = node.tag, True
                stack.extend((c, within) for c in node.children if not c.dropped)
        around, rest = [], []
        for part in parts:
            (around if holds[part[0]] and part[1] != "article" else rest).append(part)
        told = told or bool(around)
        outside = prose[page] - inside + sum(prose[n] for n, _ in around)
        others = [p for p in rest if (p[1] or not told) and prose[p[0]] > outside * (AROUND_OWN if own_prose(p[0]) else AROUND)]
        if others:
            around.append(max(others, key=lambda p: (not own_prose(p[0]), prose[p[0]])))
        kept = {n for n, _ in around}
        for node, _ in parts:
            node.dropped = node not in kept
        pages.extend(around)


def in_page_order(root: Node) -> list[Node]:
    """All nodes that may hold prose, parents before children."""
    found, stack = [], [root]
    while stack:
        node = stack.pop()
        if not node.dropped:
            found.append(node)
            stack.extend(reversed(node.children))
    return found


def measure(nodes: list[Node]) -> None:
    """Totals and composite text density of every node."""
    for node in reversed(nodes):
        own = sum(len("".join(p.split())) for p in node.parts if isinstance(p, str))
        kids = [c for c in node.children if not c.dropped]
        node.chars = own + sum(c.chars for c in kids)
        node.tags = len(kids) + sum(c.tags for c in kids)
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        else:
            node.link_chars, node.link_tags = sum(c.link_chars for c in kids), sum(c.link_tags for c in kids)
    page = nodes[0]
    linked = page.link_chars / max(page.chars, 1)
    for node in nodes:
        if node.chars:
            tags, links, rest = max(node.tags, 1), max(node.link_chars, 1), max(node.chars - node.link_chars, 1)
            base = math.log(node.chars / rest * links + linked * node.chars + math.e)
            node.density = node.chars / tags * math.log(node.chars / links * tags / max(node.link_tags, 1) + 1) / math.log(base + 1)


def is_prose(node: Node) -> bool:
    """Whether a part beside the path to the article belongs to it: text that is set in blocks or inline, not mostly links."""
    if node.chars < 2 * node.link_chars or not node.chars:
        return False
    return node.tag in PROSE or node.tag not in BLOCKS or any(n.tag in PROSE for n in in_page_order(node))


def article(nodes: list[Node]) -> Node:
    """The subtree that holds the article, parts that do not belong to it dropped.

    The path to it begins at the node with the largest sum of child densities.  A main
    element on the path is the article; an article element is joined by others as dense
    as the body and by the page's title.
    """
    found = max(nodes, key=lambda n: sum(c.density for c in n.children))
    threshold, path = nodes[0].density, [found]
    while path[-1].parent:
        path.append(path[-1].parent)
    mains, articles = ([n for n in path if n.tag == tag] for tag in ("main", "article"))
    if mains:
        return mains[-1]
    start = articles[-1] if articles else found
    for node, parent in zip(path[path.index(start) :], path[path.index(start) + 1 :]):
        if not articles and parent.parent and parent.density >= threshold:
            continue
        for child, after in zip(parent.children, [*parent.children[1:], None]):
            if child is node:
                continue
            if child.tag in HEADINGS:  # the title of a part that goes, goes with it
                joins = not (after and after.dropped) and (not articles or child.tag == "h1")
            elif articles:
                joins = any(n.tag == "article" and n.density >= threshold for n in in_page_order(child))
            else:
                joins = is_prose(child)
            child.dropped = child.dropped or not joins
        if articles:
            parent.parts = [part for part in parent.parts if isinstance(part, Node)]
    return path[-1]


def blocks(node: Node) -> list[str]:
    """The text of each block below a node, white space closed up."""
    found, piece = [], []

    def close():
        text = " ".join("".join(piece).split())
        piece.clear()
        if text:
            found.append(text)

    stack = [iter([node])]
    ends = [False]
    while stack:
        part = next(stack[-1], None)
        if part is None:
            stack.pop()
            if ends.pop():
                close()
        elif isinstance(part, str):
            piece.append(part)
        elif part.tag == "br":
            piece.append(" ")
        elif not part.dropped:
            block = part.tag in BLOCKS
            if block:
                close()
            stack.append(iter(part.parts))
            ends.append(block)
    close()
    return found


def extract(html: str) -> str:
    """The main text of a page: blocks in page order, an empty line between them."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    drop_parts_beside(builder.root)
    nodes = in_page_order(builder.root)
    measure(nodes)
    return "\n\n".join(blocks(article(nodes)))


def with_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``.

    A null or empty page, and one without prose, gives an empty text.  The markup
    itself is dropped from the result.
    """
    named = pages.withColumnRenamed(html, "__html")
    return add_columns(named, "__html", "text string", lambda h: [pa.array([extract(x or "") for x in h.to_pylist()], pa.string())]).drop("__html")
