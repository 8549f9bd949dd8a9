"""Serialisation of 64-bit integer arrays into a single buffer that supports zero-copy reads from a memory map.

The layout is the number of arrays, the length of each, and then their contents, all little-endian.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from tidemark.llm.texts import sizes_to_offsets


def pack_arrays(arrays: Sequence) -> bytes:
    header = [len(arrays), *map(len, arrays)]
    return b"".join(
        np.asarray(array).astype("<i8").tobytes() for array in (header, *arrays)
    )


def view_arrays(buffer) -> list[np.ndarray]:
    """Return the arrays written by ``pack_arrays`` as signed int64 views of ``buffer``. Only the header is read."""
    words = np.frombuffer(buffer, "<i8")
    offsets = 1 + words[0] + sizes_to_offsets(words[1 : 1 + words[0]])
    return [words[start:end] for start, end in pairwise(offsets)]
