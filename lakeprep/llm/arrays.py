"""Access to the bytes of Arrow string columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts one after another, and the offsets between them; nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset) if len(texts) else np.zeros(1, np.int64)
    return np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def each_utf8(texts: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text; nulls are empty."""
    data, ends = utf8(texts)
    view = data.tobytes()
    for start, end in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
        yield view[start:end]
