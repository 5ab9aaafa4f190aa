"""The main text of web pages, found by scoring the page's tree.

Each paragraph earns points for its length and commas, less the share of it that is links, and passes
them to the elements around it, fewer to the farther ones. The element with the most points holds the
article. What stands beside it belongs to it where most of its text is not links, however short it is; beside an
``article`` or ``main`` element, only what has a good part of its points does. Parts that are never the
article are left out wherever they stand: navigation, page headers and footers, asides, forms, scripts,
and whatever its class, id or role names an advert, notice, menu, share bar or reader comments. A class or id
counts as such a name only as a whole (``site-footer``, but not ``has-sidebar``), and never where the element
holds the page's largest article or most of its text; reader comments may be longer than what they are about.

Character references are decoded, and white space within a block becomes one space. Blocks follow in
page order, one to a line. A page that is null, empty or has no text of its own gives an empty text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeprep.functions.markup import PageReader

_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
                    "small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_LEFT_OUT = frozenset("aside audio button canvas datalist dialog footer form iframe menu nav noscript object script select style "
                      "svg template textarea title video".split())
_KEPT = frozenset("html body main article".split())
_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert form menu menubar".split())
_COMMENTS = r"comments?|disqus|replies"
_PARTS = (
    rf"ads?|adverts?|advertisements?|advertising|sponsored|sponsor|promo|promoted|banner|sidebar|{_COMMENTS}|"
    r"cookies?|consent|notices?|alert|popup|modal|overlay|menu|nav|navbar|navigation|breadcrumbs?|pagination|pager|footer|masthead|"
    r"share|sharing|social|related|recommended|newsletter|subscribe|signup|login|widget|toolbar|skip")
#: Words that say where or in what shape a part stands, not what it is.
_PLAIN = (r"site|page|main|top|bottom|left|right|header|primary|secondary|global|list|item|items|box|block|bar|area|section|container|wrapper|"
          r"wrap|inner|outer|content|body|links?|buttons?|icons?|slot|unit|form|posts|articles|stories|media|text|to|[\dx]+")
_NAMES = re.compile(rf"(?<!\S)(?:(?:{_PLAIN})[-_]+)*(?:{_PARTS})\d*(?:[-_]+(?:{_PARTS}|{_PLAIN}))*(?!\S)")
_READERS = re.compile(rf"(?<![a-z])(?:{_COMMENTS})(?![a-z])")
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")
#: Elements that end when another like them begins, and the elements that hold them.
_ITEMS = {"li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table")}
#: What a paragraph's parent, its parent and so on get of its points.
_PASSED = (1.0, 0.5, 0.25, 0.125)


class _Page(PageReader):
    """Reads a page into elements and the blocks of text that directly stand in them."""

    def __init__(self) -> None:
        super().__init__()
        self.tags, self.parents, self.left_out = ["html"], [0], [False]
        self.open = [0]
        #: Where in ``open`` each tag stands, and for each element the nearest around it that is not part of a line.
        self.places: dict[str, list[int]] = {}
        self.holders = [0]
        #: Elements that their names would leave out, and whether those names are of reader comments.
        self.named: dict[int, bool] = {}
        self._blocks: list[tuple[int, list[tuple[int, str, bool]]]] = []
        self._text: list[tuple[int, str, bool]] = []

    def _end_block(self) -> None:
        if self._text:
            self._blocks.append((self.holders[self.open[-1]], self._text))
            self._text = []

    def blocks(self, left_out: list[bool]) -> list[tuple[int, str, float]]:
        """(element, text, share of links) of each block, without what stands in elements that are ``left_out``."""
        found = []
        for holder, pieces in self._blocks:
            own = [(data, linked) for n, data, linked in pieces if not left_out[n]]
            if line := " ".join("".join(data for data, _ in own).split()):
                found.append((holder, line, min(1.0, sum(len(data) for data, linked in own if linked) / len(line))))
        return found

    def within(self, worth: list[float]) -> list[float]:
        """For each element the sum of ``worth`` over itself and all it holds."""
        total = list(worth)
        for n in range(len(total) - 1, 0, -1):
            total[self.parents[n]] += total[n]
        return total

    def article_blocks(self) -> list[tuple[int, str, float]]:
        """The blocks without those in elements left out by name."""
        blocks = self.blocks(self.left_out)
        if not self.named:
            return blocks
        worth = [0.0] * len(self.tags)
        for holder, line, links in blocks:
            worth[holder] += _worth(line, links)
        total = self.within(worth)
        holding = {0}
        for tag in ("article", "main"):
            if largest := max((n for n, own in enumerate(self.tags) if own == tag and total[n]), key=total.__getitem__, default=0):
                while largest:
                    holding.add(largest)
                    largest = self.parents[largest]
                break
        left_out = list(self.left_out)
        for n in range(1, len(left_out)):
            most = total[n] >= total[0] if self.named.get(n) else total[n] > total[0] / 2
            left_out[n] = left_out[n] or left_out[self.parents[n]] or n in self.named and n not in holding and not most
        return self.blocks(left_out)

    def _opened(self, tag: str, within: tuple[str, ...] = ()) -> int:
        """Where the innermost open ``tag`` stands, if no element of ``within`` is open inside it; else 0."""
        place = (self.places.get(tag) or [0])[-1]
        return place if all((self.places.get(other) or [0])[-1] <= place for other in within) else 0

    def _close(self, index: int) -> None:
        """End the open elements from ``index`` on."""
        for n in self.open[index:]:
            self.places[self.tags[n]].pop()
        del self.open[index:]

    def _never_article(self, tag: str, attrs: dict[str, str | None]) -> bool:
        if tag in _KEPT:
            return False
        if tag in _LEFT_OUT or tag == "header" and not self._opened("article"):
            return True
        hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true" or "display:none" in (attrs.get("style") or "").replace(" ", "")
        return hidden or attrs.get("role") in _ROLES

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE:
            self._end_block()
            for same, within in (("p", ("table", "object")), (tag, _ITEMS.get(tag))):
                if within and (index := self._opened(same, within)):
                    self._close(index)
        elif tag == "br":
            self._text.append((self.open[-1], " ", False))
        if tag not in _VOID:
            parent = self.open[-1]
            self.places.setdefault(tag, []).append(len(self.open))
            self.holders.append(self.holders[parent] if tag in _INLINE else len(self.tags))
            self.open.append(len(self.tags))
            self.tags.append(tag)
            self.parents.append(parent)
            self.left_out.append(self.left_out[parent] or bool(attrs or tag not in _INLINE) and self._never_article(tag, dict(attrs)))
            if attrs and tag not in _KEPT and not self.left_out[-1]:
                own = dict(attrs)
                names = _CAMEL.sub("-", f"{own.get('class') or ''} {own.get('id') or ''}").lower()
                if found := _NAMES.search(names):
                    self.named[self.open[-1]] = bool(_READERS.search(found[0]))

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self._end_block()
        if index := self._opened(tag):
            self._close(index)

    def handle_data(self, data: str) -> None:
        if not self.left_out[self.open[-1]]:
            self._text.append((self.open[-1], data, self._opened("a", ("p", "div", "li", "article", "body")) > 0))


def _worth(line: str, links: float) -> float:
    return (1 + line.count(",") + min(len(line) / 100, 3)) * (1 - links)


def main_text(html: str) -> str:
    """The article of one page."""
    page = _Page()
    page.feed(html)
    page.close()
    page._end_block()
    blocks = page.article_blocks()
    points = [0.0] * len(page.tags)
    for holder, line, links in blocks:
        worth = _worth(line, links)
        node = page.parents[holder] if page.tags[holder] == "p" else holder
        for share in _PASSED:
            points[node] += share * worth
            if not node:
                break
            node = page.parents[node]
    best = max(range(len(points)), key=points.__getitem__)
    around = best
    while around and page.tags[around] not in ("article", "main"):
        around = page.parents[around]
    best = around or best
    size, linked = [0.0] * len(points), [0.0] * len(points)
    for holder, line, links in blocks:
        size[holder] += len(line)
        linked[holder] += links * len(line)
    size, linked = page.within(size), page.within(linked)
    # An element that is alone in another stands for it.
    while best and size[page.parents[best]] == size[best]:
        best = page.parents[best]
    beside = page.parents[best] if best else -1
    kept = [n == best or n > 0 and page.parents[n] == beside and linked[n] < size[n] / 2 for n in range(len(points))]
    for n in range(1, len(kept)):
        kept[n] = kept[n] or kept[page.parents[n]]
    return "\n".join(line for holder, line, links in blocks if kept[holder] or holder == beside and links < 0.5)


def article_of(html: Column) -> Column:
    """The main text of each page."""

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([main_text(page.as_py() or "") for page in pages], pa.string())

    return extract(html)
