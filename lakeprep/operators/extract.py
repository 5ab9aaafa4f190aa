"""Content extraction from fetched pages, as an Arrow-batched stage.

Spark has no tolerant HTML parser (``xpath`` rejects the unclosed tags real pages have), so
pages go through the standard library's ``html.parser`` inside ``mapInPandas``. Only the columns
the parser needs cross into Python, after the JVM has filtered the rows, and the results come
back as ordinary columns.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.functions.markup import PageReader
from lakeprep.shipping import ship_by_value

FIELDS = ("title", "h1", "article")
VOID_TAGS = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
                       "source", "track", "wbr"})
RAW_TEXT_TAGS = frozenset({"script", "style"})
_SPACES = re.compile(r"[\s ]+")

PAGE_FIELDS_SCHEMA = ("title string, h1 string, article string, links array<string>, "
                      "has_title boolean, has_h1 boolean, has_article boolean")


def _clean(parts: list[str]) -> str | None:
    text = _SPACES.sub(" ", "".join(parts)).strip()
    return text or None


class _PageParser(PageReader):
    """Collects the text of the first title, h1 and article element, whether others have any, and every a@href.

    Open elements are kept on a stack; an end tag closes everything opened after its matching
    start tag, so an unclosed element ends where its parent (or the page) ends.
    """

    def __init__(self) -> None:
        super().__init__()
        self.stack: list[str] = []
        self.standing: Counter[str] = Counter()   # how often each tag is on the stack
        self.open: list[tuple[str, int, int, int]] = []   # (field, its place in found, stack depth, first part)
        self.parts: list[str] = []   # text since the outermost open field began
        self.written = -1   # the last part that is more than spaces
        self.found: dict[str, list[str | None]] = {f: [] for f in FIELDS}
        self.links: list[str] = []
        self.raw_depth = 0

    def _space(self) -> None:
        if self.open:
            self.parts.append(" ")

    def handle_starttag(self, tag, attrs):
        tag = tag.lower()
        self._space()
        if tag == "a":
            for k, v in attrs:
                if k.lower() == "href" and v is not None:
                    self.links.append(v)
                    break
        if tag in VOID_TAGS:
            return
        self.stack.append(tag)
        self.standing[tag] += 1
        if tag in RAW_TEXT_TAGS:
            self.raw_depth += 1
        if tag in FIELDS:
            self.open.append((tag, len(self.found[tag]), len(self.stack), len(self.parts)))
            self.found[tag].append(None)

    def handle_startendtag(self, tag, attrs):
        tag = tag.lower()
        self._space()
        if tag == "a":
            for k, v in attrs:
                if k.lower() == "href" and v is not None:
                    self.links.append(v)
                    break

    def handle_endtag(self, tag):
        tag = tag.lower()
        self._space()
        if not self.standing[tag]:
            return
        while self.stack:
            top = self.stack.pop()
            self.standing[top] -= 1
            if top in RAW_TEXT_TAGS:
                self.raw_depth -= 1
            self._close_to(len(self.stack))
            if top == tag:
                break

    def _close_to(self, depth: int) -> None:
        while self.open and self.open[-1][2] > depth:
            field, place, _, first = self.open.pop()
            if self.written >= first:
                # Of the later elements of a kind it only matters that they have text.
                self.found[field][place] = _clean(self.parts[first:]) if place == 0 else ""
            if not self.open:
                self.parts, self.written = [], -1

    def handle_data(self, data):
        if self.raw_depth == 0 and self.open:
            if _SPACES.sub("", data):
                self.written = len(self.parts)
            self.parts.append(data)

    def finish(self) -> None:
        self.close()
        self._close_to(0)


def decode_body(content: bytes) -> str:
    """UTF-8 text, or Latin-1 when the bytes are not valid UTF-8."""
    try:
        return content.decode("utf-8")
    except UnicodeDecodeError:
        return content.decode("latin-1")


def parse_page(content: bytes | None) -> dict:
    """Fields of one page: first title/h1/article text, links, and whether any such element has text."""
    out = {"title": None, "h1": None, "article": None, "links": [],
           "has_title": False, "has_h1": False, "has_article": False}
    if content is None:
        return out
    try:
        p = _PageParser()
        p.feed(decode_body(content))
        p.finish()
    except Exception:  # a page the parser cannot handle gives a row of nulls
        return out
    for f in FIELDS:
        texts = p.found[f]
        out[f] = texts[0] if texts else None
        out["has_" + f] = any(t is not None for t in texts)
    out["links"] = p.links
    return out


def _page_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        parsed = [parse_page(c) for c in pdf["content"]]
        rest = pdf.drop(columns=["content"])
        fields = pd.DataFrame(parsed, index=rest.index, columns=[c.split(" ")[0] for c in PAGE_FIELDS_SCHEMA.split(", ")])
        yield pd.concat([rest, fields], axis=1)


def extract_html(pages: DataFrame, content_col: str = "content") -> DataFrame:
    """Add title, h1, article, links and has_title/has_h1/has_article; drops the body column."""
    rest = [f for f in pages.schema.fields if f.name != content_col]
    staged = pages.select(*[f.name for f in rest], F.col(content_col).alias("content"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rest) + ", " + PAGE_FIELDS_SCHEMA
    return staged.mapInPandas(_page_batches, schema)


ship_by_value(__name__)
