"""Stand-ins for ids and names that only the holder of a key can trace back.

An id is enciphered (a Feistel network over 62 bits with keyed hashes), so different ids always have different stand-ins and equal
ones the same. Stand-ins lie beyond 2^62 on either side of zero, where no id is. The key travels with the function's code and
appears in no plan, log or result.
"""

from __future__ import annotations

from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeprep.shipping import ship_by_value

_HALF = (1 << 31) - 1
_ROUNDS = 6
_SYLLABLES = "ba be bo da de di ka ki ko la li lo ma mi mo na ni no ra ri ro sa si so ta ti to va vi zo".split()


def _mixed(key: bytes, number: int, half: int) -> int:
    return int.from_bytes(blake2b(b"%d:%d" % (number, half), key=key, digest_size=8).digest(), "big")


def stand_in(number: int, key: bytes) -> int:
    """The stand-in of an id between -2^62 and 2^62."""
    own = number if number >= 0 else -1 - number
    if own >> 62:
        raise ValueError("ids beyond 62 bits have no stand-in")
    left, right = own >> 31, own & _HALF
    for turn in range(_ROUNDS):
        left, right = right, left ^ _mixed(key, turn, right) & _HALF
    found = (1 << 62) + (left << 31 | right)
    return found if number >= 0 else -1 - found


def pseudonym(number: Column, key: bytes) -> Column:
    """The stand-in of each id; null for a null."""

    @F.arrow_udf("long")
    def replace(ids: pa.Array) -> pa.Array:
        return pa.array([None if i is None else stand_in(i, key) for i in ids.to_pylist()], pa.int64())

    return replace(number)


def invented_name(number: Column, key: bytes) -> Column:
    """A made-up first and last name for each id, the same for the same id; different ids may share one."""

    @F.arrow_udf("string")
    def name(ids: pa.Array) -> pa.Array:
        found = []
        for i in ids.to_pylist():
            rest, words = _mixed(key, -1, i or 0), []
            for size in (2, 3):
                word = ""
                for _ in range(size):
                    rest, part = divmod(rest, len(_SYLLABLES))
                    word += _SYLLABLES[part]
                words.append(word.capitalize())
            found.append(None if i is None else " ".join(words))
        return pa.array(found, pa.string())

    return name(number)


ship_by_value(__name__)
