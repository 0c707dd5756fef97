"""Main text of web pages by composite text density."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spruce.llm.batches import slices

_TAG = re.compile(
    r"""<!--.*?(?:-->|$)|<([/!?]?)([a-zA-Z][^\s/>]*|(?<=[!?]))((?:"[^"]*(?:"|$)|'[^']*(?:'|$)|[^>"'])*+)(?:>|$)""", re.DOTALL
)
#: Elements that start and end a block of text; all others run within one.
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID = frozenset(["hr"])
_TEXT = frozenset("h1 h2 h3 h4 h5 h6 p".split())
#: Elements whose content is not markup.
_RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
#: Elements that never hold main text, as blocks or within one.
_DROPPED = frozenset("head nav footer aside form menu dialog".split())
_DROPPED_INLINE = frozenset("noscript template button select svg object canvas audio video".split())
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)|'([^']*)|([^\s"'>]+))""", re.IGNORECASE)
#: Whole names of blocks beside the main text, and of readers' replies.
_BESIDE = re.compile(
    r"ads?|ads?[_-](?:slot|unit|box|banner|container|wrapper)|advert\w*|sponsor\w*|promo\w*|banner|breadcrumbs?|complementary|contentinfo|notice|popup|modal"
    r"|(?:(?:site|top|main|left|right|primary|secondary)[_-])?(?:navigation|nav|navbar|menu|sidebar)|(?:site[_-])?(?:header|footer)"
    r"|(?:cookies?|consent)(?:[_-](?:banner|notice|consent|bar|popup))?|newsletter(?:[_-](?:signup|form|box))?"
    r"|(?:share|social)(?:[_-](?:links|buttons|icons|bar|share))?|related(?:[_-](?:posts|articles|links|stories))?"
)
_REPLIES = re.compile(r"comments?(?:[_-](?:list|section|area|thread))?|disqus(?:[_-]thread)?")
#: A block of such a name with more than this share of the page's text stays.
#: Replies never do, however many there are.
_MOST, _MOST_REPLIES = 0.5, 1.0
#: An open element that a new one of the same group ends.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


def _most(attributes: str) -> float:
    """The share of the page's text up to which a block with ``attributes`` is
    dropped for its names."""
    names = [n for found in _NAMES.findall(attributes) for n in "".join(found).lower().split()]
    if any(map(_REPLIES.fullmatch, names)):
        return _MOST_REPLIES
    return _MOST if any(map(_BESIDE.fullmatch, names)) else 0.0


class _Node:
    """A block element: its characters outside links, and the tags below it;
    ``size`` counts all characters, ``most`` is what ``_most`` gives; ``inside`` tells
    whether the element is an article or part of one."""

    __slots__ = ("tag", "parent", "dropped", "most", "article", "inside", "own", "chars", "tags", "size", "total")

    def __init__(self, tag: str, parent: _Node | None, dropped: bool, most: float = 0.0):
        self.tag, self.parent, self.dropped, self.most = tag, parent, dropped, most
        self.article = tag in ("article", "main")
        self.inside = self.article or (parent is not None and parent.inside)
        self.own = self.chars = self.tags = self.size = 0
        self.total = 0.0

    def density(self) -> float:
        return self.chars / max(self.tags, 1)

    def path(self):
        node = self
        while node:
            yield node
            node = node.parent


def _read(html: str) -> tuple[list[_Node], list[tuple[_Node, str]]]:
    """The block elements, parents first, and the text blocks with their element."""
    top = _Node("body", None, False)
    nodes, blocks, at, parts = [top], [], top, []
    position, link, hidden = 0, False, ""
    still_open: Counter[str] = Counter()

    def leave(last: _Node):
        nonlocal at
        while at is not last.parent:
            still_open[at.tag] -= 1
            at = at.parent

    def end_block():
        if parts:
            if text := " ".join("".join(parts).split()):
                blocks.append((at, text))
            parts.clear()

    def add(text: str):
        if text and not hidden and not at.dropped:
            text = unescape(text) if "&" in text else text
            parts.append(text)
            if not link:
                at.own += len(text)

    while found := _TAG.search(html, position):
        add(html[position : found.start()])
        position, tag = found.end(), (found[2] or "").lower()
        if tag in _RAW and not found[1]:
            close = re.compile(rf"</{re.escape(tag)}(?=[\s/>]|$)", re.IGNORECASE).search(html, position)
            position = close.start() if close else len(html)
        elif hidden:
            hidden = "" if found[1] and tag == hidden else hidden
        elif tag in _BLOCKS:
            if found[1]:
                if still_open[tag]:
                    end_block()
                    leave(next(n for n in at.path() if n.tag == tag))
                    link = False
                continue
            end_block()
            for n in at.path():
                if n.tag == "p" or n.tag in _ENDS.get(tag, ()):
                    leave(n)
                elif n.tag not in ("td", "th"):
                    break
            if tag in ("html", "body") or tag in _VOID:
                continue
            dropped = at.dropped or tag in _DROPPED or (tag == "header" and not at.inside)
            at = _Node(tag, at, dropped, _most(found[3]))
            still_open[tag] += 1
            nodes.append(at)
        elif tag == "a":
            link = not found[1]
        elif tag == "br":
            parts.append(" ")
        elif tag in _DROPPED_INLINE and not found[1] and not found[3].endswith("/"):
            hidden = tag
    add(html[position:])
    end_block()
    return nodes, blocks


def _drop_named(nodes: list[_Node], blocks: list[tuple[_Node, str]]):
    """Drop blocks beside the main text by name. One that is or holds an article,
    or has most of the text, is a wrapper whose name tells of something else. Size
    says nothing of blocks outside the articles of a page that has some."""
    for node, text in blocks:
        node.size += len(text)
    for node in reversed(nodes[1:]):
        node.parent.size += node.size
        node.parent.article |= node.article and not node.dropped
    for node in nodes[1:]:
        wrapper = node.article and node.most != _MOST_REPLIES
        if node.most and not wrapper:
            judged = not nodes[0].article or node.inside
            wrapper = (judged or node.article) and node.size > node.most * nodes[0].size
        node.dropped |= node.parent.dropped or (node.most > 0 and not wrapper)


def _enclosing(nodes: list[_Node], best: _Node, threshold: float) -> set[int]:
    """What to keep of a page without an article element: all parts of the least
    element that holds ``best``, every other element as dense as ``threshold``, and
    headings and paragraphs, which may be short; but no lists of links."""
    inside, above = {id(best)}, {id(n) for n in best.path()}
    passing, menus = {id(best): 1}, set()
    for node in nodes[1:]:
        if id(node.parent) in inside or id(node.parent) in menus:
            (inside if id(node.parent) in inside else menus).add(id(node))
        elif id(node) not in above and not node.dropped and node.size:
            if node.tag not in _TEXT and 2 * node.chars < node.size:
                menus.add(id(node))
            elif node.own and (node.tag in _TEXT or node.density() >= threshold):
                passing[id(node)] = 1
    for node in reversed(nodes[1:]):
        passing[id(node.parent)] = passing.get(id(node.parent), 0) + passing.get(id(node), 0)
    widest = next(n for n in best.path() if passing[id(n)] == passing[id(nodes[0])])
    kept = {id(widest)}
    for node in nodes[1:]:
        if id(node.parent) in kept and id(node) not in menus:
            kept.add(id(node))
    return kept


def main_text(html: str) -> str:
    """The article of a page, one line for each block of text.

    Every block element has a density: characters outside links for each tag
    below it. The subtree whose children's densities have the largest sum is
    the article; it is widened to an enclosing ``article`` or ``main``, and to
    siblings of its kind that are as dense as the thinnest element between it
    and the body. Without those elements it is widened to all that is as dense,
    with headings and paragraphs, wherever they stand. Menus, notices, adverts, comments and the like are taken out
    by element and class names first.
    """
    nodes, blocks = _read(html)
    _drop_named(nodes, blocks)
    for node in reversed(nodes):
        node.chars += node.own
        node.total += node.own
        if node.parent and not node.dropped:
            node.parent.chars += node.chars
            node.parent.tags += node.tags + 1
            node.parent.total += node.density()
    best = max(reversed(nodes), key=lambda n: -1 if n.dropped else n.total)
    threshold = min(n.density() for n in best.path())
    article = next((n for n in best.path() if n.tag in ("article", "main")), None)
    if not article:
        kept = _enclosing(nodes, best, threshold)
        return "\n".join(text for node, text in blocks if not node.dropped and id(node) in kept)
    best = article
    kept: set[int] = set()
    for n in nodes:
        if n is best or id(n.parent) in kept or (n.parent is best.parent and n.tag == best.tag != "p" and n.density() >= threshold):
            kept.add(id(n))
    return "\n".join(text for node, text in blocks if not node.dropped and id(node) in kept)


def extract(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages``; the text is empty
    where the html is null, empty or holds none."""

    def run(batches):
        for page_ids, urls, pages_html in slices(batches):
            yield pa.record_batch([pa.array(page_ids, pa.int64()), pa.array(urls, pa.string()), pa.array([main_text(h) for h in pages_html], pa.string())], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit(""))).mapInArrow(run, "page_id long, url string, text string")
