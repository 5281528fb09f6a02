"""Texts of a batch as one line of UTF-16 code units, for character n-gram work in numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

MARGIN = 8


def code_units(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """All texts with ``MARGIN`` zero units after each, and the ``len + 1`` offsets at which they start.

    The margin keeps an n-gram of up to ``MARGIN`` units inside one text. NULL
    is empty, and a zero character inside a text reads as a space.
    """
    gap = "\0" * MARGIN
    own = [(t or "").replace("\0", " ") for t in texts.to_pylist()]
    encoded = [(t.lower() if lower else t).encode("utf-16-le") for t in own]
    ends = np.cumsum([0, *(len(e) // 2 + MARGIN for e in encoded)])
    return np.frombuffer((gap.encode("utf-16-le")).join([*encoded, b""]), np.uint16), ends
