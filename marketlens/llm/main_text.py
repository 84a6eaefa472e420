"""Main text of web pages: paragraphs score the elements that contain them, and the best one is kept."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)(?:>|\Z)|([^<]+|<)""", re.S
)
_HINT = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
#: Names such as ``has-sidebar`` tell what is inside or beside an element, not what it is.
_STATE = re.compile("(?:has|with|no|without)[-_A-Z]")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript template iframe xmp".split())
#: Elements that are not part of an article.
LEFT_OUT = RAW | frozenset("nav footer aside form button select dialog menu head svg canvas object audio video".split())
#: Inline elements; all others start a block of text of their own.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rb rp rt ruby s samp small span "
    "strike strong sub sup time tt u var".split()
)
#: Start tags that end an open paragraph.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote center details dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr main menu nav ol p pre section table ul".split()
)
#: Words in class, id or role that mark what surrounds an article.
SURROUNDING = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment commentaires comentarios commentlist comments "
    "complementary contentinfo cookie cookies consent disqus footer gdpr kommentare masthead menu modal nav navbar navigation newsletter "
    "notice notices pager pagination popup promo promoted related replies respond search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split()
)
#: Those of them that name a text of its own, which may be longer than the article.
OWN_TEXT = frozenset(
    "comment commentaires comentarios commentlist comments consent cookie cookies disqus gdpr kommentare notice notices replies respond".split()
)

#: Elements nested deeper than this become siblings, as in browsers.
MOST_DEPTH = 512
#: Elements that hold a paragraph; their points go to the element around them.
PARAGRAPHS = frozenset("p pre h1 h2 h3 h4 h5 h6 li td blockquote".split())


@dataclass(eq=False)
class Element:
    """An open or closed element with the points that its paragraphs gave it."""

    tag: str
    parent: Element | None
    mark: str = ""
    left_out: bool = False
    depth: int = 0
    own_weight: float = 0.0
    weight: float = 0.0
    articles: int = 0
    mains: int = 0
    titles: int = 0
    points: float = 0.0
    chars: int = 0
    link_chars: int = 0

    def ancestors(self):
        node = self
        while node is not None:
            yield node
            node = node.parent

    def score(self) -> float:
        return self.points * (1 - self.link_chars / self.chars) if self.chars else 0.0


@dataclass
class Page:
    """The text blocks of a page in order, each with the element that holds it, and all elements in order."""

    blocks: list[tuple[Element, str]] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)


def _points(text: str) -> float:
    return 1 + text.count(",") + min(len(text) / 100, 3)


def _mark(tag: str, attributes: str, parent: Element) -> str:
    """Why an element seems to surround the article: its ``tag``, its ``name``, or a name for a text of its ``own``."""
    if tag in LEFT_OUT and tag != "form":
        return "tag"
    if tag == "header":  # an article's own header holds its title
        return "" if any(e.tag in ("article", "main") for e in parent.ancestors()) else "tag"
    if tag in ("article", "main", "body", "html") or tag in INLINE:  # words of a sentence, such as code, are named for their looks
        return ""
    names = (name for value in _HINT.findall(attributes) for name in value.strip("\"'").split() if not _STATE.match(name))
    words = {word.lower() for name in names for word in _NAME_PART.findall(name)} & SURROUNDING
    return "own" if words & OWN_TEXT else "name" if words or tag == "form" else ""


def _weigh(elements: list[Element], marks: tuple[str, ...], kept: set[Element]) -> None:
    """Sum up the text, articles and titles in each element, without what the ``marks`` leave out."""
    for e in elements:
        e.left_out = e.parent is not None and (e.parent.left_out or e.mark in marks and e not in kept)
        e.weight, e.articles, e.mains, e.titles = 0.0 if e.left_out else e.own_weight, 0, 0, 0
    for e in reversed(elements):
        if e.weight:
            e.articles += e.tag == "article"
            e.mains += e.tag == "main"
            e.titles += e.tag == "h1"
            if e.parent is not None:
                e.parent.weight += e.weight
                e.parent.articles += e.articles
                e.parent.mains += e.mains
                e.parent.titles += e.titles


def _holding_article(elements: list[Element]) -> set[Element]:
    """The marked elements that hold the article all the same, such as a form around the whole page.

    An element around ``<main>`` always does.  Comments and notices can outweigh an article, so an element
    named after them needs the only ``<article>``, or the page's title and most of its text.  Any other name or a form
    needs an ``<article>`` when none stands outside, or most of the text when no article is marked elsewhere.
    """
    root, kept = elements[0], set()
    _weigh(elements, (), kept)
    kept.update(e for e in elements if e.mark and e.mains)
    _weigh(elements, ("tag",), kept)
    kept.update(
        e for e in elements
        if e.mark == "own" and (e.articles == root.articles == 1 and not root.mains or e.titles and 2 * e.weight > root.weight)
    )
    _weigh(elements, ("tag", "own"), kept)

    def standing_free() -> set[Element]:
        hidden, free = set(), set()
        for e in elements:
            if e.left_out or e.parent in hidden or e.mark == "name" and e not in kept:
                hidden.add(e)
            elif e.weight and e.tag in ("article", "main"):
                free.add(e)
        return free

    unsure = [e for e in elements if e.mark == "name" and e not in kept and (e.articles or 2 * e.weight > root.weight)]
    free = standing_free() if unsure else set()
    for e in sorted(unsure, key=lambda e: -e.weight):
        holds = e.articles and not free
        if not holds and 2 * e.weight > root.weight:
            elsewhere = free.difference(e.ancestors())
            holds = len(elsewhere) != 1 and all(a.tag != "main" for a in elsewhere)  # several are teasers
        if holds:
            kept.add(e)
            free = standing_free()
    return kept


def read_page(html: str, kept: frozenset[int] = frozenset()) -> Page:
    """Split markup into text blocks, tolerating tags that are missing or cut off.

    Leaves out the text of marked elements, but for those whose numbers are in ``kept``.
    """
    page, root = Page(), Element("html", None)
    page.elements.append(root)
    node, holder = root, root  # the innermost open element, and the innermost that is not inline
    text: list[str] = []
    link_chars, links, at = 0, 0, 0

    def close_block():
        nonlocal text, link_chars
        if text and (block := " ".join(unescape("".join(text)).split())):
            page.blocks.append((holder, block))
            for e in holder.ancestors():
                e.chars += len(block)
                e.link_chars += min(link_chars, len(block))
        text, link_chars = [], 0

    def close(tag: str, within: frozenset | set = frozenset()):
        """Close the innermost open ``tag`` and what is open in it, but nothing beyond an element of ``within``."""
        nonlocal node, holder, links
        found = node
        while found.parent is not None and found.tag != tag:
            if found.tag in within:
                return
            found = found.parent
        if found.parent is None:
            return
        while node is not found.parent:
            links -= node.tag == "a"
            node = node.parent
        if tag not in INLINE:
            close_block()
            holder = next(e for e in node.ancestors() if e.tag not in INLINE)

    while at < len(html):
        token = _TOKEN.match(html, at)
        at = token.end()
        ending, name, attributes, plain = token.groups()
        if plain == "<" and re.match("/?[a-zA-Z]", html[at : at + 2]):  # a tag with an unclosed quotation mark
            end = html.find(">", at)
            at = len(html) if end < 0 else end + 1
            continue
        if plain is not None:
            if not links and not plain.isspace():
                node.own_weight += _points(plain)
            if not node.left_out:
                text.append(plain)
                link_chars += len(plain) * (links > 0)
        elif name is None:
            continue
        elif ending:
            close(name.lower())
        else:
            tag = name.lower()
            if node.tag == "head" and tag not in VOID and tag not in RAW:  # its end tag may be missing
                close("head")
            if tag in ENDS_PARAGRAPH:
                close("p", {"td", "th", "button", "object"})
            if tag in ("li", "td", "th", "tr", "dt", "dd", "option"):
                close(tag, {"ul", "ol", "table", "dl", "select"} | ({"tr"} if tag in ("td", "th") else set()))
            if tag in RAW:
                end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            elif tag in VOID:
                text.append(" ")
                if tag == "hr":
                    close_block()
            elif not attributes.rstrip().endswith("/"):
                if tag not in INLINE:
                    close_block()
                while node.depth >= MOST_DEPTH:
                    links -= node.tag == "a"
                    node = node.parent
                mark = _mark(tag, attributes, node)
                left_out = node.left_out or mark != "" and len(page.elements) not in kept
                node = Element(tag, node, mark, left_out, node.depth + 1)
                page.elements.append(node)
                links += tag == "a"
                if tag not in INLINE:
                    holder = node
    close_block()
    return page


def main_text(html: str) -> str:
    """The article of a page: its blocks in page order, joined by line feeds; empty if it has none.

    Each block gives its container a point, one for each comma and up to three for
    length; half of that goes to the next element out, a third to the one after, and so on.
    An element's score is discounted by the share of its text that is links.  The best element
    is kept, with the siblings that score at least a fifth of it and the paragraphs and headings beside it.
    What surrounds an article by its tag or name is left out before, unless it holds the article.
    """
    page = read_page(html)
    if any(e.mark for e in page.elements) and (holding := _holding_article(page.elements)):
        page = read_page(html, frozenset(i for i, e in enumerate(page.elements) if e in holding))
    reached: dict[Element, None] = {}
    for holder, block in page.blocks:
        points = _points(block)
        outer = holder.parent if holder.tag in PARAGRAPHS else holder
        for distance, element in enumerate((outer or holder).ancestors(), 1):
            element.points += points / distance
            reached[element] = None
    if not reached:
        return ""
    best = max(reached, key=lambda e: (e.score(), e.tag in ("article", "main")))
    # Parts of a marked-up article belong together, however its points are spread.
    best = next((e for e in best.ancestors() if e.tag in ("article", "main")), best)
    beside = {holder for holder, _ in page.blocks if holder.tag in PARAGRAPHS and 2 * holder.link_chars < holder.chars}
    siblings = {e for e in beside | set(reached) if e.parent is best.parent is not None}
    kept = {best} | {e for e in siblings if e in beside or e.score() >= best.score() / 5}
    return "\n".join(block for holder, block in page.blocks if any(e in kept for e in holder.ancestors()))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    ``pages`` has an ``html`` column; null and empty pages, and pages of menus and notices only, have an empty text.
    """

    def extract(batches):
        for batch in batches:
            texts = [main_text(t.as_py() or "") for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")
