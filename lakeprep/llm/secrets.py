"""Credentials left in text.

Three kinds have a fixed form: ``assign`` (a credential's name, a separator and a value of 8 or more
characters), ``access`` (cloud access key ids) and ``hex`` (32 or more hexadecimal digits). A fourth,
``guess``, judges values that stand near a credential's name without that form. It adds up what an
attacker must try: the cheapest way to cut the value into common words, dates, repeats, keyboard
walks and characters found by brute force. A value that takes over 2^40 guesses is a secret; one that
is cheaper is a placeholder or plain prose.

Positions count code points, ends exclusive. Nulls and texts without secrets have no spans.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeprep.llm.arrays import each_utf8

KINDS = ("assign", "access", "hex", "guess")
GUESS_BITS = 40.0

# Common parts of passwords and placeholders, most frequent first.
WORDS = """password admin welcome letmein qwerty login master hello secret user test guest root default changeme
example sample dummy temp token access server system database mysql oracle postgres redis summer winter spring autumn
monday friday january august october dragon monkey shadow sunshine princess football baseball superman batman love
money house family company office private public internet computer network service account manager support please
enter insert here your value string none null true false demo prod staging local host mail site web key pass word
""".split()
_RANK = {word: rank for rank, word in enumerate(WORDS, 1)}
_LONGEST, _STARTS = max(map(len, WORDS)), {word[:3] for word in WORDS}
_PLAIN = str.maketrans("013457@$!", "oleastasi")
_KEYS = {c: (x + 0.5 * y, y) for y, row in enumerate(("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")) for x, c in enumerate(row)}
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/._]?[01]?\d[-/._]?[0-3]?\d)?|[0-3]?\d[-/._]?[01]?\d[-/._]?(?:19|20)\d\d")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
# A name and what may stand between it and its value: directly behind the name, or behind the rest of a longer identifier.
_NAME = re.compile(r"pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|api[ _-]?key|access[ _-]?key|bearer", re.I | re.A)
_VALUE = r"""["'`(]?(?=[^\s"'`()<>,;]{8})"""
_BEHIND_NAME = re.compile(rf"""["'`]?(?:\s{{1,4}}(?:is|was|are|to|for|of))?\s{{0,4}}(?:[:=]|->)?\s{{0,4}}{_VALUE}""", re.I | re.A)
_BEHIND_IDENTIFIER = re.compile(rf"""["'`]?\s{{0,4}}(?:[:=]|->)\s{{0,4}}{_VALUE}""", re.A)
_IDENTIFIER_END, _VALUE_END = re.compile(r"[^\w-]|->", re.A), re.compile(r"""[\s"'`()<>,;]""", re.A)
_IN_ADDRESS = re.compile(r"://[^\s/:@]+:([^\s/@]{8,})@", re.A)
_NAMES = (b"passw", b"secret", b"token", b"apikey", b"api_key", b"api-key", b"api key", b"passphrase", b"passcode", b"pwd",
          b"credential", b"accesskey", b"access key", b"access-key", b"access_key", b"bearer", b"://")
_DIGITS = bytes(120 if b in b"0123456789abcdef" else 32 for b in range(256))


def _near(a: str, b: str) -> bool:
    return a in _KEYS and b in _KEYS and a != b and abs(_KEYS[a][0] - _KEYS[b][0]) <= 1 and abs(_KEYS[a][1] - _KEYS[b][1]) <= 1


def _repeats(value: str, unit: int) -> list[int]:
    """For each place, how many characters from there on are the same as ``unit`` characters later."""
    same = [0] * (len(value) + 1)
    for i in range(len(value) - unit - 1, -1, -1):
        if value[i] == value[i + unit]:
            same[i] = same[i + 1] + 1
    return same


def guess_bits(value: str) -> float:
    """Binary logarithm of the guesses that the cheapest cut of ``value`` takes."""
    classes = ((r"[a-z]", 26), (r"[A-Z]", 26), (r"[0-9]", 10), (r"[^A-Za-z0-9]", 33))
    # Letters alone are most likely a word of some language, which takes far fewer guesses a letter.
    brute = 2.0 if re.fullmatch(r"[^\W\d_]?[^\W\d_A-Z]*[.!?:]*", value) else log2(sum(n for p, n in classes if re.search(p, value)) or 1)
    low = value.lower()
    plain = low.translate(_PLAIN)
    best = [0.0] + [float("inf")] * len(value)
    repeats = [(unit, _repeats(low, unit)) for unit in range(1, 9)]

    def reach(start: int, end: int, bits: float) -> None:
        best[end] = min(best[end], best[start] + bits)

    for i in range(len(value)):
        reach(i, i + 1, brute)
        for j in range(i + 3, min(i + _LONGEST, len(value)) + 1) if plain[i : i + 3] in _STARTS or low[i : i + 3] in _STARTS else ():
            if rank := _RANK.get(plain[i:j]) or _RANK.get(low[i:j]):
                changed = sum(a != b for a, b in zip(value[i:j], plain[i:j], strict=True))
                reach(i, j, log2(rank) + 1 + changed)
        if dated := _DATE.match(value, i):
            reach(i, dated.end(), log2(365 * 120))
        for unit, same in repeats:
            if same[i] >= unit:
                times = same[i] // unit + 1
                reach(i, i + unit * times, brute * unit + log2(times))
        if i == 0 or not _near(low[i - 1], low[i]):
            end, turns = i + 1, 0
            while end < len(low) and _near(low[end - 1], low[end]):
                step = [_KEYS[low[x]][0] - _KEYS[low[x - 1]][0] for x in (end - 1, end)] if end > i + 1 else [0, 0]
                turns += step[0] != step[1]
                end += 1
            if end >= i + 3:
                reach(i, end, log2(len(_KEYS) * (end - i)) + 3 * turns)
    return best[-1]


def _named_values(line: str) -> Iterator[tuple[int, int]]:
    """(start, end) of what may be the value of a credential's name, the reading behind the whole identifier first."""
    found = [(m.start(), m.end(), m.span(1)) for m in _IN_ADDRESS.finditer(line)]
    found += [(m.start(), m.end(), None) for m in _NAME.finditer(line)]
    # Names and values can overlap over a long stretch, so where they end is looked up, not read again each time.
    identifier_ends, value_ends = ([m.start() for m in end.finditer(line)] + [len(line)] if found else [] for end in (_IDENTIFIER_END, _VALUE_END))
    for _, at, address in sorted(found):
        if address:
            yield address
            continue
        behind = identifier_ends[bisect_left(identifier_ends, at)]
        for value in (_BEHIND_IDENTIFIER.match(line, behind) if behind > at else None, _BEHIND_NAME.match(line, at)):
            if value:
                yield value.end(), value_ends[bisect_left(value_ends, value.end())]


def _spans(text: bytes) -> list[tuple[int, int, int]]:
    """(start, kind's place in KINDS, end) of all secrets, in order."""
    named = any(map(text.lower().__contains__, _NAMES))
    access = b"AKIA" in text
    digits = b"x" * 32 in text.translate(_DIGITS)
    if not (named or access or digits):
        return []
    line = text.decode()
    spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(line) if len(m[2]) >= 8] if named else []
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(line)] if access else []
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(line)] if digits else []
    if named:
        taken: list[tuple[int, int]] = []
        for start, _, end in sorted(spans):
            if taken and start < taken[-1][1]:
                taken[-1] = taken[-1][0], max(taken[-1][1], end)
            else:
                taken.append((start, end))
        # Of readings that end alike the first decides: a name's parts don't make a placeholder a secret.
        judged: set[int] = set()
        for start, end in _named_values(line):
            before = bisect_left(taken, (end,))
            if end not in judged and not (before and start < taken[before - 1][1]):
                judged.add(end)
                if guess_bits(line[start:end]) > GUESS_BITS:
                    spans.append((start, 3, end))
                    taken.insert(before, (start, end))
    return sorted(spans)


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])


def secrets_in(text: Column) -> Column:
    """Array of (kind, start, end) of all secrets, by start and then kind; empty for a text that is null."""

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in _spans(t)] for t in each_utf8(texts)], pa.list_(_SPAN))

    return find(text)


def redacted(text: Column, mark: str = "[secret]") -> Column:
    """The text with ``mark`` in place of each stretch that secrets cover; texts without any, and nulls, stay as they are."""

    @F.arrow_udf("string")
    def redact(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            changed: list[str | None] = []
            for text in each_utf8(texts):
                spans = _spans(text)
                line, parts, at = text.decode() if spans else "", [], 0
                for start, _, end in spans:
                    if start >= at:
                        parts += [line[at:start], mark]
                    at = max(at, end)
                changed.append("".join([*parts, line[at:]]) if spans else None)
            yield pa.array(changed, pa.string())

    return F.coalesce(redact(text), text)
