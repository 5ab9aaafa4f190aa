"""A reader of HTML as it is found: nothing in a page stops it, and its time grows with the page's length."""

from __future__ import annotations

from html.parser import HTMLParser

from lakeprep.shipping import ship_by_value


class PageReader(HTMLParser):
    """The standard parser, for pages with markup that it refuses or would read again and again.

    As in a browser, a declaration of unknown kind is a comment, and a tag, comment or declaration that never ends takes
    the rest of the page. A first tag whose attribute lacks its closing quote ends at the next ``>`` instead.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._unclosed = False

    def _or_rest(self, end: int) -> int:
        return end if end >= 0 else len(self.rawdata)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)

    def parse_html_declaration(self, i: int) -> int:
        return self._or_rest(super().parse_html_declaration(i))

    def parse_comment(self, i: int, report: int = 1) -> int:
        return self._or_rest(super().parse_comment(i, report))

    def parse_pi(self, i: int) -> int:
        return self._or_rest(super().parse_pi(i))

    def parse_endtag(self, i: int) -> int:
        return self._or_rest(super().parse_endtag(i))

    def parse_starttag(self, i: int) -> int:
        end = super().parse_starttag(i)
        if end < 0 and not self._unclosed:
            self._unclosed = True
            end = self.rawdata.find(">", i) + 1 or -1
        return self._or_rest(end)


ship_by_value(__name__)
