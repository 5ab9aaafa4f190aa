"""Encoding text with a SentencePiece model, with the place in the text that each piece stands for.

Text is normalised first. A model may hold a compiled map from strings to their replacements: a trie, in a double array,
whose longest match at a place is replaced. Every byte of normalised text keeps the place of the stretch that
it came from, so each piece can be traced to the bytes of the original text, whatever was replaced,
dropped or added before it.

Positions count bytes of UTF-8, ends exclusive. The marks of beginning and end stand for no bytes. A null text is empty.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeprep.llm.arrays import each_utf8

SPACE = "▁".encode()
#: How many texts are encoded before their pieces are handed on.
_ROWS = 256


def fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of the fields of a Protocol Buffers message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        tag = number()
        if tag & 7 == 0:
            yield tag >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(tag & 7) or number()
            yield tag >> 3, message[at : at + size]
            at += size


class CharacterMap:
    """A compiled map: the size of its trie, the trie's units of 32 bits, and the replacements, each ended by a zero byte."""

    def __init__(self, compiled: bytes) -> None:
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.texts = compiled[4 + size :]

    def longest(self, text: bytes, start: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest entry that ``text`` has at ``start``."""
        if not self.units:
            return None
        found = None
        node, unit = 0, self.units[0]
        for at in range(start, len(text)):
            # A unit holds the distance to its children, whether one of them is a value, and its own byte.
            node ^= (unit >> 10) << ((unit & 512) >> 6)
            node ^= text[at]
            unit = self.units[node]
            if unit & 0x800000FF != text[at]:
                break
            if unit >> 8 & 1:
                value = self.units[node ^ (unit >> 10) << ((unit & 512) >> 6)] & 0x7FFFFFFF
                found = at + 1 - start, self.texts[value : self.texts.index(b"\0", value)]
        return found


class Normaliser:
    """The rules of a model for text: its character map, and what it does with white space."""

    def __init__(self, model: bytes) -> None:
        rules: dict[int, int | bytes] = {}
        self.whole: list[bytes] = []
        self.space_after = False
        for number, value in fields(model):
            if number == 1:
                piece = dict(fields(value))
                if piece.get(3, 1) == 4:
                    self.whole.append(piece[1])
            elif number == 2:
                self.space_after = bool(dict(fields(value)).get(24, 0))
            elif number == 3:
                rules |= dict(fields(value))
        self.map = CharacterMap(rules.get(2, b""))
        self.add_space, self.trim, self.mark_spaces = (bool(rules.get(n, 1)) for n in (3, 4, 5))
        # Symbols that a user defined are never changed.
        self.kept = re.compile(b"|".join(map(re.escape, sorted(self.whole, key=len, reverse=True)))) if self.whole else None
        self.plain = not self.map.units and not self.trim and not self.whole

    def _replaced(self, text: bytes) -> Iterator[tuple[int, int, bytes]]:
        """Stretches of text and what stands in their place."""
        at = 0
        while at < len(text):
            own = self.kept.match(text, at) if self.kept else None
            found = (len(own[0]), own[0]) if own else self.map.longest(text, at)
            if not found:
                first = text[at]
                size = 1 if first < 0xC0 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4
                found = size, text[at : at + size]
            yield at, at + found[0], found[1]
            at += found[0]

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Normalised text, and for each of its bytes where the stretch that it stands for starts and ends."""
        mark = SPACE if self.mark_spaces else b" "
        if self.plain:
            return self._spaced(text, mark)
        parts, starts, ends, sizes = [], [], [], []
        space = self.trim
        for start, end, new in self._replaced(text):
            if self.trim and space:
                new = new.lstrip(b" ")
            if new:
                parts.append(new.replace(b" ", mark))
                starts.append(start)
                ends.append(end)
                sizes.append(len(parts[-1]))
                space = self.trim and new.endswith(b" ")
        while self.trim and parts and parts[-1].endswith(mark):
            sizes[-1] -= len(mark)
            parts[-1] = parts[-1][: -len(mark)]
            if not parts[-1]:
                del parts[-1], starts[-1], ends[-1], sizes[-1]
        if self.add_space and (parts or text and not self.trim):
            parts.insert(len(parts) if self.space_after else 0, mark)
            edge = (ends[-1] if self.space_after else starts[0]) if starts else 0
            for places, value in ((starts, edge), (ends, edge), (sizes, len(mark))):
                places.insert(len(places) if self.space_after else 0, value)
        return b"".join(parts), np.repeat(np.array(starts, np.int64), sizes), np.repeat(np.array(ends, np.int64), sizes)

    def _spaced(self, text: bytes, mark: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The common case, in which only spaces change: characters are found all at once."""
        data = np.frombuffer(text, np.uint8)
        first = np.flatnonzero(data & 0xC0 != 0x80)
        last = np.append(first[1:], len(data))[: len(first)]
        sizes = np.where(data[first] == 32, len(mark), last - first)
        new = text.replace(b" ", mark)
        starts, ends = np.repeat(first, sizes), np.repeat(last, sizes)
        if text and self.add_space:
            edge = len(text) if self.space_after else 0
            new = new + mark if self.space_after else mark + new
            place = len(starts) if self.space_after else 0
            starts, ends = (np.insert(x, place, [edge] * len(mark)) for x in (starts, ends))
        return new, starts, ends


class Encoder:
    """Ids and places of the pieces of texts."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.normalise = Normaliser(model)
        # Of a message given twice, the later fields hold: no map, no added space, none trimmed or marked.
        unchanged = b"\x12\x00\x18\x00\x20\x00\x28\x00"
        self.bare = SentencePieceProcessor(model_proto=model + b"\x1a" + bytes([len(unchanged)]) + unchanged)
        self.marks = self.bare.bos_id(), self.bare.eos_id()
        ids = range(self.bare.vocab_size())
        self.sizes = np.array([1 if self.bare.is_byte(i) else len(self.bare.id_to_piece(i).encode()) for i in ids], np.int32)

    def _pieces(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids and lengths in bytes of the pieces of normalised text."""
        ids = np.array(self.bare.encode(text), np.int32)
        if self.bare.unk_id() in ids:
            return ids, np.array([len(p.surface.encode()) for p in self.bare.encode(text, out_type="immutable_proto").pieces], np.int32)
        return ids, self.sizes[ids]

    def __call__(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, starts and ends of the text's pieces, with the marks of beginning and end."""
        plain, starts, ends = self.normalise(text)
        ids, sizes = self._pieces(plain.decode())
        until = np.cumsum(sizes, dtype=np.int64)
        begin, end = self.marks
        found = np.empty((3, len(ids) + 2), np.int32)
        found[:, 0], found[:, -1] = (begin, 0, 0), (end, len(text), len(text))
        found[:, 1:-1] = ids, starts[until - sizes], ends[until - 1]
        return tuple(found)


def _each(lists: pa.Array) -> Iterator[np.ndarray | None]:
    """The numbers of each list."""
    values, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
    for start, end, given in zip(offsets[:-1].tolist(), offsets[1:].tolist(), lists.is_valid().to_pylist(), strict=True):
        yield values[start:end] if given else None


_PARTS = {"ids": "array<int>", "starts": "array<int>", "ends": "array<int>", "packed": "binary", "decoded": "string"}


def encoded(text: Column, model_file: str, parts: tuple[str, ...] = ("ids", "starts", "ends")) -> Column:
    """Struct of the named parts. ``ids``, ``starts`` and ``ends`` have an element for each piece, with its place in the text's bytes;
    ``packed`` are the ids in the form that files of training data have, and ``decoded`` is the text that they stand for.

    ``model_file`` is read where this is called and sent to the tasks.
    """
    model = Path(model_file).read_bytes()

    @F.arrow_udf(f"struct<{', '.join(f'{part}: {_PARTS[part]}' for part in parts)}>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from sentencepiece import SentencePieceProcessor

        encoder, decoder = Encoder(model), SentencePieceProcessor(model_proto=model)
        for texts in (batch.slice(start, _ROWS) for batch in batches for start in range(0, len(batch), _ROWS)):
            found = [encoder(text) for text in each_utf8(texts)]
            offsets = pa.array(np.cumsum([0, *(len(ids) for ids, *_ in found)]), pa.int32())
            made = {"packed": lambda: pa.array([ids.astype("<u4").tobytes() for ids, *_ in found], pa.binary()),
                    "decoded": lambda: pa.array([decoder.decode(ids.tolist()) for ids, *_ in found], pa.string())}
            lists = dict(zip(("ids", "starts", "ends"), zip(*found, strict=True), strict=True))
            yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(lists[part]), pa.int32())) if part in lists
                                              else made[part]() for part in parts], list(parts))

    return encode(text)


def decoded(ids: Column, model_file: str) -> Column:
    """The text that an array of ids stands for."""
    model = Path(model_file).read_bytes()

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model)
        for lists in batches:
            yield pa.array([None if own is None else processor.decode(own.tolist()) for own in _each(lists)], pa.string())

    return decode(ids)
