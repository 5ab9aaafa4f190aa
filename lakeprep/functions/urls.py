"""Resolving links against the page that has them, by the rules for URL references (RFC 3986)."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeprep.shipping import ship_by_value

# Scheme, authority, path and query; the fragment is left behind.
_PARTS = re.compile(r"(?:([A-Za-z][A-Za-z0-9+.-]*):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?", re.S)


def _without_dots(path: str) -> str:
    """The path with its ``.`` and ``..`` segments carried out."""
    rooted, kept = path.startswith("/"), []
    segments = path.split("/")[1 if rooted else 0 :]
    for segment in segments:
        if segment == "..":
            del kept[-1:]
        elif segment != ".":
            kept.append(segment)
    if segments[-1] in (".", ".."):
        kept.append("")
    return "/" * rooted + "/".join(kept)


def resolve(base: str, link: str) -> str:
    """The URL that ``link`` means on the page ``base``, without a fragment."""
    scheme, host, path, query = _PARTS.match(link).groups()
    own_scheme, own_host, own_path, own_query = _PARTS.match(base).groups()
    if scheme is None and host is None:
        if not path:
            path, query = own_path, own_query if query is None else query
        elif path.startswith("/"):
            path = _without_dots(path)
        else:
            folder = own_path.rpartition("/")[0] + "/" if own_path or own_host is None else "/"
            path = _without_dots((folder if "/" in own_path or own_host is not None else "") + path)
        host = own_host
    else:
        path = _without_dots(path)
    scheme = scheme or own_scheme
    return "".join([f"{scheme}:" if scheme else "", "" if host is None else f"//{host}", path, "" if query is None else f"?{query}"])


def _host(url: str) -> str | None:
    """Host in lower case of an http or https URL, else null."""
    scheme, authority, *_ = _PARTS.match(url).groups()
    if (scheme or "").lower() not in ("http", "https") or not authority:
        return None
    return re.sub(r":\d*$", "", authority.rpartition("@")[2]).lower() or None


def link_target(page: Column | str, link: Column | str, same_host: bool = False) -> Column:
    """The URL that a link leads to, null unless it is an http or https URL; with ``same_host``, one on the page's own host."""

    @F.arrow_udf("string")
    def target(pages: pa.Array, links: pa.Array) -> pa.Array:
        found = []
        for base, ref in zip(pages.to_pylist(), links.to_pylist(), strict=True):
            url = None if base is None or ref is None else resolve(base, ref.strip())
            host = None if url is None else _host(url)
            found.append(url if host is not None and (not same_host or host == _host(base)) else None)
        return pa.array(found, pa.string())

    return target(page, link)


def same_host_target(page: Column | str, link: Column | str) -> Column:
    """The URL that a link leads to, null unless it is an http or https URL on the page's own host."""
    return link_target(page, link, same_host=True)


ship_by_value(__name__)
