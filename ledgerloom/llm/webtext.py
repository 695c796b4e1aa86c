"""Main text of web pages: blocks are judged alone first, then doubtful ones by their neighbours."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Frequent function words of English, French, German, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset(
    """
    a an and are as at be but by for from had has have he her his i if in is it its not of on or she that the their
    they this to was we were which with you au aux avec ce ces cette dans de des du elle en est et il ils la le les
    leur mais ne nous ou par pas pour qui que se ses son sur un une vous aber als am auch auf aus bei das dem den der
    die ein eine einen einer er es für hat ich im ist mit nach nicht noch nur oder sich sie sind so über und von vor
    war wie wird zu zum zur al como con del el entre esta este ha la las lo los más muy no o para pero por sin su sus
    también y ya che di da e gli i mi nel non per si sono una com dos em mais na não os uma aan dat een het hij ik met
    niet te van voor zijn
    """.split()
)
#: Elements whose text never belongs to the page's own text.
HIDDEN = frozenset("head script style template noscript svg math iframe object canvas".split())
ASIDE = frozenset("nav header footer aside form button select textarea dialog menu".split())
#: Words in a class, id or role that mark an element as something beside the page's own text.
ASIDE_WORDS = frozenset(
    """
    ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent cookie
    cookies disqus footer form header menu navbar navigation nav newsletter notice notices pagination popup promo
    promotion related share sharing sidebar social sponsor sponsored subscribe toolbar
    """.split()
)
#: Words that only say where such an element stands or what it holds, as in ``sidebar-left``.
PLACE_WORDS = frozenset(
    """
    area article articles bar block blog body bottom box button buttons container global icons inner item items left
    link links list main outer page post posts primary right secondary section signup site slot top user widget wrap
    wrapper
    """.split()
)
#: Marks that are also found on elements around a whole page.
WRAPPERS = frozenset("form header sidebar".split())
COMMENTS = frozenset("comment comments disqus".split())
MAIN = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
NOT_SHOWN = re.compile(r"(?i)(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand inside a line; every other one begins and ends a block.
INLINE = frozenset(
    """
    a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small
    span strike strong sub sup time tt u var wbr
    """.split()
)
#: Elements that may stand in an open head; any other start tag ends it.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
_ENDS_P = """
    address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2
    h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table ul
"""
_ROWS = "tbody tfoot thead"
_BARRIERS = "button caption object table td template th"
#: Elements whose end tag may be left out: the start tags that end them, and the elements they are not looked for beyond.
IMPLIED_ENDS = tuple(
    (frozenset(tags.split()), frozenset(starts.split()), frozenset(barriers.split()))
    for tags, starts, barriers in (
        ("p", _ENDS_P, _BARRIERS),
        ("a", "a", _BARRIERS),
        ("li", "li", f"{_BARRIERS} dir menu ol ul"),
        ("dd dt", "dd dt", f"{_BARRIERS} dl"),
        ("option", "optgroup option", "select datalist"),
        ("optgroup", "optgroup", "select"),
        ("td th", f"td th tr {_ROWS}", "table template"),
        ("tr", f"tr {_ROWS}", "table template"),
        (_ROWS, _ROWS, "table template"),
    )
)
#: The same by start tag: pairs of the elements it ends and the barriers.
ENDED_BY = {tag: [(tags, barriers) for tags, starts, barriers in IMPLIED_ENDS if tag in starts] for _, starts, _ in IMPLIED_ENDS for tag in starts}
WORD = re.compile(r"[^\W\d_]+")

GOOD, BAD, DOUBTFUL = 1, -1, 0
LONG_CHARS = 70
STOP_DENSITY = 0.3
LINK_DENSITY = 0.5


@dataclass
class Element:
    """An element of the page and what its tag and names say about it."""

    tag: str
    parent: int  # place in the list of elements
    hidden: bool
    marks: frozenset[str]  # words that mark it as something beside the page's own text
    link: int = 0  # place of the link around it or of itself if it is one, else 0
    heading: bool = False
    first_block: int = 0
    closed: bool = False  # by an end tag of its own


@dataclass
class Block:
    """A run of text between two block borders."""

    element: int
    parts: list[str] = field(default_factory=list)
    links: list[tuple[int, int]] = field(default_factory=list)  # element and length of each piece of link text

    @property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())


def marking_words(name: str) -> set[str]:
    """Words of a class, id or role that mark an element as an aside.

    All its words must do so or tell a place: ``cookie-notice`` and ``sidebar-left`` are
    asides, ``has-sidebar`` and ``comments-open`` say something about the page.
    """
    parts = {x for x in re.split(r"[^a-z]+", name) if x}
    return parts & ASIDE_WORDS if parts <= ASIDE_WORDS | PLACE_WORDS else set()


class _Blocks(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("", 0, False, frozenset())]
        self.open = [0]
        self.blocks = [Block(0)]
        self.count: Counter[str] = Counter()  # open elements by tag

    def _border(self) -> None:
        self.blocks.append(Block(self.open[-1]))

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.blocks[-1].parts.append(" ")
        self._imply_ends(tag)
        if tag in VOID:
            return
        parent = self.open[-1]
        hidden, marks = self.elements[parent].hidden, set()
        names = {k: v or "" for k, v in attrs}
        if tag not in ("html", "body"):
            for name in " ".join(names[k] for k in ("class", "id", "role") if k in names).lower().split():
                marks |= marking_words(name)
            if tag in ASIDE:
                marks.add(tag)
            if self.count["article"]:
                marks.discard("header")  # of the article, with its headline
            hidden = hidden or tag in HIDDEN or "hidden" in names or bool(NOT_SHOWN.search(names.get("style", "")))
        self.count[tag] += 1
        self.open.append(len(self.elements))
        link = len(self.elements) if tag == "a" and "href" in names else self.elements[parent].link
        heading = tag in HEADINGS or self.elements[parent].heading
        self.elements.append(Element(tag, parent, hidden, frozenset(marks), link, heading, len(self.blocks) - 1))
        if tag not in INLINE or marks:
            self._border()

    def _imply_ends(self, tag: str) -> None:
        """Close the elements that end where ``tag`` starts."""
        if tag == "body":
            self._close_last(frozenset(("head",)), frozenset())
        elif tag not in IN_HEAD:
            self._end_head()
        for tags, barriers in ENDED_BY.get(tag, ()):
            self._close_last(tags, barriers)

    def _end_head(self) -> None:
        if self.elements[self.open[-1]].tag == "head":
            self._close(len(self.open) - 1)

    def _close_last(self, tags: frozenset[str], barriers: frozenset[str]) -> None:
        """Close the innermost open element of ``tags``, unless a barrier stands inside it."""
        if not any(self.count[tag] for tag in tags):
            return
        for at in range(len(self.open) - 1, 0, -1):
            tag = self.elements[self.open[at]].tag
            if tag in tags:
                return self._close(at)
            if tag in barriers:
                return

    def handle_endtag(self, tag):
        if self.count[tag]:
            at = next(k for k in range(len(self.open) - 1, 0, -1) if self.elements[self.open[k]].tag == tag)
            self.elements[self.open[at]].closed = True
            self._close(at)

    def _close(self, at: int) -> None:
        """Close the open elements from place ``at`` on."""
        closed = [self.elements[k] for k in self.open[at:]]
        self.count.subtract(x.tag for x in closed)
        del self.open[at:]
        if any(x.tag not in INLINE or x.marks for x in closed):
            self._border()

    def handle_data(self, data):
        if data.strip():
            self._end_head()
        element = self.elements[self.open[-1]]
        if not element.hidden:
            self.blocks[-1].parts.append(data)
            if element.link:
                self.blocks[-1].links.append((element.link, len(data.strip())))

    def link_chars(self, k: int) -> int:
        """Length of the link text in a block. A link that is never closed ends with the block it began in."""
        links = ((self.elements[a], chars) for a, chars in self.blocks[k].links)
        return sum(chars for a, chars in links if a.closed or a.first_block == k)


def wrappers(elements: list[Element], found: list[tuple[Block, str, int]]) -> set[int]:
    """Marked elements that hold the page's own text all the same.

    Those are the ones around a main element. Where no article stands outside marked
    elements, they are also the ones with most of the text, comments left out, if they
    hold an article or their mark is common around whole pages.
    """
    if not any(x.marks for x in elements):
        return set()
    marked, comments, article = ([False] * len(elements) for _ in range(3))
    for k, x in enumerate(elements):
        marked[k] = marked[x.parent] or bool(x.marks)
        comments[k] = comments[x.parent] or not COMMENTS.isdisjoint(x.marks)
        article[k] = article[x.parent] or x.tag in MAIN
    own = [(b.element, len(text), label) for b, text, label in found if label != BAD and not comments[b.element]]
    free = any(article[k] and not marked[k] for k, _, _ in own)
    most = max((label for _, _, label in own), default=GOOD)
    chars, holds_main, holds_article = [0] * len(elements), [False] * len(elements), [False] * len(elements)
    for k, size, label in own:
        chars[k] += size if label == most else 0
    for k in range(len(elements) - 1, 0, -1):  # children come after their parents
        x = elements[k]
        holds_main[k] |= x.tag == "main" and not comments[k]
        holds_article[k] |= x.tag == "article" and not comments[k]
        chars[x.parent] += chars[k]
        holds_main[x.parent] |= holds_main[k]
        holds_article[x.parent] |= holds_article[k]

    def around_text(k: int) -> bool:
        return not free and 2 * chars[k] > chars[0] and (holds_article[k] or not WRAPPERS.isdisjoint(elements[k].marks))

    return {k for k, x in enumerate(elements) if x.marks and (holds_main[k] or around_text(k))}


def places(elements: list[Element], kept: set[int]) -> tuple[list[bool], list[int]]:
    """Of each element, whether it is an aside, and the number of its article (0 outside)."""
    aside, section = [False] * len(elements), [0] * len(elements)
    sections = 0
    for k, x in enumerate(elements):
        aside[k] = aside[x.parent] or bool(x.marks) and k not in kept
        section[k] = section[x.parent]
        if x.tag in MAIN and not section[k] and not aside[k]:
            sections += 1
            section[k] = sections
    return aside, section


def judge(text: str, link_chars: int, heading: bool) -> int:
    """First pass: a block's own evidence. A headline may be a link to its story."""
    if link_chars > LINK_DENSITY * len(text):
        return DOUBTFUL if heading else BAD
    words = WORD.findall(text.lower())
    if len(text) >= LONG_CHARS and sum(w in STOP_WORDS for w in words) >= STOP_DENSITY * len(words):
        return GOOD
    return DOUBTFUL


def without_single_links(labels: list[int]) -> list[int]:
    """Labels of an article's blocks for judging others: a line of links says nothing of them unless another is next to it."""
    around = [DOUBTFUL, *labels, DOUBTFUL]
    return [DOUBTFUL if label == BAD and BAD not in (before, after) else label for before, label, after in zip(around, labels, around[2:])]


def settle(labels: list[int]) -> list[int]:
    """Second pass: doubtful blocks take the label of the nearest decided block.

    Text wins at equal distances. Where no block is decided as text, as in short notes or
    in languages without stop words here, the doubtful blocks are the text.
    """
    if GOOD not in labels:
        return [BAD if label == BAD else GOOD for label in labels]
    away = len(labels) + 1
    nearest = [[away, away] for _ in labels]  # distance to text, to other blocks
    for order in (range(len(labels)), range(len(labels) - 1, -1, -1)):
        text = other = away
        for k in order:
            text, other = text + 1, other + 1
            if labels[k] == GOOD:
                text = 0
            elif labels[k] == BAD:
                other = 0
            nearest[k] = [min(nearest[k][0], text), min(nearest[k][1], other)]
    return [GOOD if text <= other else BAD for text, other in nearest]


def holds_text(found: list[tuple[Block, str, int]], known_words: bool) -> bool:
    """Whether blocks outside the articles hold text of their own.

    One of them must be decided as text. On a page where none is, its language may have no
    stop words here; then a long block that isn't mostly links will do.
    """
    return any(label == GOOD or not known_words and label == DOUBTFUL and len(text) >= LONG_CHARS for _, text, label in found)


def main_text(html: str | None) -> str:
    """The page's own text, one block a line; empty if there is none.

    Menus, headers, footers, sidebars, notices, adverts, forms, comments, scripts and
    styles are left out. What stands outside the articles of a page is judged by itself and
    left out if no block of it is clearly text.
    Elements around the page's own text are no asides, whatever their names say. Character
    references are decoded and white space inside a block becomes one space.
    """
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    found = [
        (b, text, judge(text, parser.link_chars(k), parser.elements[b.element].heading))
        for k, b in enumerate(parser.blocks)
        if b.parts and (text := b.text)
    ]
    aside, section = places(parser.elements, wrappers(parser.elements, found))
    sections = defaultdict(list)
    known_words = False
    for k, (block, _, label) in enumerate(found):
        if not aside[block.element]:
            sections[section[block.element]].append(k)
            known_words = known_words or label == GOOD
    if max(section) and not holds_text([found[k] for k in sections[0]], known_words):
        del sections[0]
    kept = []
    for number, places_in_page in sections.items():
        labels = [found[k][2] for k in places_in_page]
        labels = settle(without_single_links(labels) if number else labels)
        kept += [k for k, label in zip(places_in_page, labels) if label == GOOD and found[k][2] != BAD]
    return "\n".join(found[k][1] for k in sorted(kept))


def extracted(html: Column | str) -> Column:
    """``main_text`` of a column of pages; null pages give an empty text."""

    @F.pandas_udf("string")
    def column(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(p) for p in pages], dtype=object)

    return column(html)
