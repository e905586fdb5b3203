"""Simple-8b coding of non-negative integers in 64-bit words.

The top four bits of a word select how many values share the other sixty and
how wide each is.  Every block of ``BLOCK`` values starts a new word, so blocks
can be packed, found and decoded independently and all at once with numpy.
Values of more than 60 bits are escapes: their word holds selector 0 and a
position in a separate list of full values.
"""

from __future__ import annotations

import numpy as np

BLOCK = 512
#: Values per word, widest packing first; selector k is entry k - 1.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
_ESCAPE, _OUTSIDE = 61, 255


def _widths(values: np.ndarray) -> np.ndarray:
    exponents = (values.astype(np.float64).view(np.int64) >> 52) - 1022
    return np.clip(exponents, 0, _ESCAPE).astype(np.uint8)


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, the first word of each block, and the values of escapes in order."""
    values = np.ascontiguousarray(values, dtype=np.uint64)
    blocks = -(-len(values) // BLOCK)
    stride = BLOCK + COUNTS[0]
    width = np.full((blocks, stride), _OUTSIDE, np.uint8)
    flat = np.full(blocks * BLOCK, _OUTSIDE, np.uint8)
    flat[:len(values)] = _widths(values)
    width[:, :BLOCK] = flat.reshape(blocks, BLOCK)
    # choice[b, i]: selector of the fullest word that can start at value i.
    choice = np.zeros((blocks, BLOCK), np.uint8)
    widest, reach = width.copy(), 1
    for selector in range(len(COUNTS), 0, -1):
        count = COUNTS[selector - 1]
        while reach < count:  # the widest of the next `reach` values
            step = min(reach, count - reach)
            widest[:, :stride - step] = np.maximum(widest[:, :stride - step], widest[:, step:])
            reach += step
        choice = np.where(widest[:, :BLOCK] <= np.uint8(WIDTHS[selector - 1]), np.uint8(selector), choice)
    size = np.concatenate([[1], COUNTS])
    length = np.full(blocks, BLOCK)
    if blocks:
        length[-1] = len(values) - (blocks - 1) * BLOCK
    # A word starts at each marked value; all blocks are walked side by side.
    marked = np.zeros((blocks, BLOCK), bool)
    at, active = np.zeros(blocks, np.int64), np.arange(blocks)
    while len(active):
        here = at[active]
        marked[active, here] = True
        at[active] = here + size[choice[active, here]]
        active = active[at[active] < length[active]]
    start = np.flatnonzero(marked)
    selector = choice.ravel()[start]
    words = selector.astype(np.uint64) << np.uint64(60)
    for s in range(1, len(COUNTS) + 1):
        rows = np.flatnonzero(selector == s)
        for k in range(COUNTS[s - 1] if len(rows) else 0):
            words[rows] |= values[start[rows] + k] << np.uint64(k * WIDTHS[s - 1])
    escaped = np.flatnonzero(selector == 0)
    words[escaped] = np.arange(len(escaped), dtype=np.uint64)
    return words, np.searchsorted(start, np.arange(blocks) * BLOCK), values[start[escaped]]


def unpack(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """The values packed in ``words``; any run of whole blocks can be given."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    size = np.concatenate([[1], COUNTS])[selector]
    ends = np.cumsum(size)
    out = np.empty(ends[-1] if len(ends) else 0, np.uint64)
    start = ends - size
    for s in range(1, len(COUNTS) + 1):
        rows = np.flatnonzero(selector == s)
        mask = np.uint64((1 << int(WIDTHS[s - 1])) - 1)
        for k in range(COUNTS[s - 1] if len(rows) else 0):
            out[start[rows] + k] = (words[rows] >> np.uint64(k * WIDTHS[s - 1])) & mask
    escaped = np.flatnonzero(selector == 0)
    out[start[escaped]] = escapes[words[escaped].astype(np.int64)]
    return out
