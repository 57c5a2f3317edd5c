"""A small HTML reader: a tree of block elements, and the text blocks they hold in page order."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

#: A tag ends before the next one starts, so one that is never closed is passed over once.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|svg|textarea|select|iframe|object|title)\b[^<>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/<>]*+)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?/][^<>]*+>",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HREF = re.compile(r"(?:^|\s)href\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.I)
_REFERENCE = re.compile(r"&#?\w+;")
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements that start a text block of their own.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements that never hold a page's main text.
FURNITURE = frozenset("aside button datalist dialog fieldset footer form head header menu nav".split())
#: Words in a class, id or role that mark an element as something other than main text.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disqus "
    "footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice notification pagination popup promo "
    "promoted related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Of these, words for lists of other texts, which may be articles themselves.
_OTHER_TEXTS = frozenset(
    "ad ads advert advertisement comment comments disqus popup promo promoted related replies sponsor sponsored widget".split())
#: Part of a name that tells what is beside an element or missing from it, not what the element is.
_BESIDE = re.compile(r"(?<![^\s_-])(?:no|has|with|without)[_-]\S+", re.I)
#: Inside an article, a name marks furniture only if each of its words is one of the above or one of these, which name a container.
_CONTAINER_WORDS = frozenset(
    "area bar block body box button buttons container content icon icons inner item items link links list outer panel post posts "
    "section slot text title unit wrap wrapper".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 header".split())
#: Elements nested deeper than this are put beside each other, as browsers do, so that trees stay shallow.
_DEEPEST = 100
#: An open element that a new element of one of these kinds ends.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


@dataclass(slots=True, eq=False)
class Node:
    """A block element.  ``label`` is its tag and class, ``place`` its element in another tree once aligned.

    ``named`` has the words of its names that mark it as furniture, and ``shelf`` is the element that holds its children.
    """

    tag: str
    label: str
    parent: Node | None = None
    children: list[Node] = field(default_factory=list)
    furniture: bool = False
    named: frozenset[str] = frozenset()
    landmark: str = ""
    place: int = -1
    depth: int = 0
    shelf: Node | None = None


def _open(tag: str, attributes: str, parent: Node) -> Node:
    names = _names(attributes)
    named = _furniture_words(names, bool(parent.landmark))
    # An article's own header holds its heading; the page's header does not.
    by_tag = tag in FURNITURE and not (tag == "header" and parent.landmark == "article")
    structural = tag in ("html", "body", "article", "main")
    node = Node(tag, f"{tag}.{names}" if names else tag, parent, depth=parent.depth + 1)
    node.shelf = node if node.depth < _DEEPEST else parent.shelf
    node.furniture = by_tag or bool(attributes and _HIDDEN.search(attributes)) or (structural and "comment" in names.lower() and bool(named))
    if not structural and not (tag in _HEADINGS and parent.landmark == "article"):
        node.named = named
    if tag in ("article", "main") and not node.furniture:
        # What holds an article is more than the menu or sidebar it is named after.
        holders, above = [], parent
        while above and above.tag not in ("article", "main"):
            holders.append(above)
            above = above.parent
        if not any(h.furniture or not _OTHER_TEXTS.isdisjoint(h.named) for h in holders):
            for h in holders:
                h.named = frozenset()
    node.landmark = tag if tag in ("article", "main") and parent.landmark != "article" else parent.landmark
    return node


def read_page(page: str) -> tuple[Node, list[tuple[Node, str]]]:
    """The element tree of a page, and its text blocks with the element that holds each.

    Scripts, styles, comments and other invisible parts are left out, character
    references are decoded and white space is evened out.  Unclosed and wrongly
    nested elements are accepted.
    """
    root = current = Node("html", "html")
    root.shelf = root
    blocks: list[tuple[Node, str]] = []
    text: list[str] = []
    at = 0

    def end_block() -> None:
        line = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if line:
            blocks.append((current, line))

    for m in _MARKUP.finditer(page):
        if m.start() > at:
            text.append(page[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            text.append(" ")
        elif tag == "hr":
            end_block()
        elif m[2]:
            node = current
            while node.parent and node.tag != tag:
                node = node.parent
            if node.parent:
                end_block()
                current = node.parent
        elif tag in ("html", "body"):
            continue
        elif tag in BLOCKS or tag in FURNITURE or (m[4] and _furniture_words(_names(m[4]), bool(current.landmark))):
            end_block()
            if current.tag == "p" and tag in BLOCKS:
                current = current.parent
            while current.tag in _ENDS.get(tag, ()):
                current = current.parent
            node = _open(tag, m[4], current)
            if not m[4].endswith("/") or tag in BLOCKS:
                current.shelf.children.append(node)
                current = node
    text.append(page[at:])
    end_block()
    # Only now is it known which elements hold an article.
    todo = [root]
    for node in todo:
        node.furniture = node.furniture or bool(node.named) or bool(node.parent and node.parent.furniture)
        todo += node.children
    return root, blocks


def _names(attributes: str) -> str:
    return " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)) if attributes else ""


def _furniture_words(names: str, in_article: bool) -> frozenset[str]:
    """The words of an element's names that mark it as furniture.

    In an article they must make up a whole name: ``share-buttons`` is furniture
    there, and ``share-price`` is what the article is about.
    """
    if not names:
        return frozenset()
    parts = [{w.lower() for w in _NAME_PART.findall(name)} for name in _BESIDE.sub(" ", names).split()]
    if in_article:
        parts = [p - {"header"} for p in parts if p <= FURNITURE_NAMES | _CONTAINER_WORDS]
    return FURNITURE_NAMES.intersection(set().union(*parts))


def page_links(page: str) -> list[str]:
    """Where the links of a page lead, in page order and decoded; what stands in comments and scripts is no link."""
    targets = [_HREF.search(m[4]) for m in _MARKUP.finditer(page) if not m[2] and (m[3] or "").lower() == "a"]
    return [" ".join(_REFERENCE.sub(lambda r: html.unescape(r[0]), t[1] or t[2] or t[3] or "").split()) for t in targets if t]
