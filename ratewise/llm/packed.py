"""Simple-8b: whole numbers packed into 64-bit words.

The top four bits of a word select how many values it holds and how wide they are.  Values are coded
in blocks of ``BLOCK``, and each block records where its words begin, so blocks are coded and decoded
side by side with array operations.  A value of 60 bits or more is an escape: the words hold a zero
in its place, and a list of positions and values puts it back.
"""

from __future__ import annotations

import struct

import numpy as np

#: Values per word and their width in bits, by selector.
LAYOUTS = ((240, 0), (120, 0), (60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10),
           (5, 12), (4, 15), (3, 20), (2, 30), (1, 60))
COUNTS = np.array([c for c, _ in LAYOUTS])
BLOCK = 1024

_HEAD = struct.Struct("<4sQQQ")
_MAGIC = b"S8B1"


def _selectors(values: np.ndarray, room: np.ndarray) -> np.ndarray:
    """For each position, the selector of the fullest word that can begin there."""
    best = np.full(len(values), 15, np.uint8)
    left = np.ones(len(values), bool)
    for selector, (count, width) in enumerate(LAYOUTS[:15]):
        if selector == 1:
            continue  # a run of 120 zeros is not worth a second search
        wide = np.concatenate([[0], np.cumsum(values >= (1 << width), dtype=np.int64)])
        fits = left & (room >= count)
        at = np.flatnonzero(fits)
        at = at[wide[at + count] == wide[at]]
        best[at] = selector
        left[at] = False
    return best


def pack(values: np.ndarray) -> bytes:
    """Code unsigned 64-bit values."""
    values = np.ascontiguousarray(values, np.uint64)
    escapes = np.flatnonzero(values >= np.uint64(1 << 60))
    plain = values
    if len(escapes):
        plain = values.copy()
        plain[escapes] = 0
    n = len(values)
    blocks = -(-n // BLOCK)
    ends = np.minimum(np.arange(1, blocks + 1) * BLOCK, n)
    room = np.repeat(ends, np.diff(np.concatenate([[0], ends]))) - np.arange(n)
    selectors = _selectors(plain, room) if n else np.zeros(0, np.uint8)
    # Walk all blocks at once, one word of each per step.
    at, block, firsts, owners = np.arange(blocks) * BLOCK, np.arange(blocks), [], []
    while len(at):
        firsts.append(at)
        owners.append(block)
        at = at + COUNTS[selectors[at]]
        going = at < ends[block]
        at, block = at[going], block[going]
    first = np.concatenate(firsts) if firsts else np.zeros(0, np.int64)
    first.sort()
    chosen = selectors[first].astype(np.int64)
    words = chosen.astype(np.uint64) << np.uint64(60)
    for selector, (count, width) in enumerate(LAYOUTS):
        if width:
            own = np.flatnonzero(chosen == selector)
            for k in range(count if len(own) else 0):
                words[own] |= plain[first[own] + k] << np.uint64(k * width)
    offsets = np.searchsorted(first, np.arange(blocks) * BLOCK).astype(np.uint32)
    return b"".join([_HEAD.pack(_MAGIC, n, len(words), len(escapes)), offsets.tobytes(), words.tobytes(),
                     escapes.astype(np.uint64).tobytes(), values[escapes].tobytes()])


def unpack(data: bytes, first_block: int = 0, last_block: int | None = None) -> np.ndarray:
    """Decode the values of all blocks, or of a range of blocks."""
    magic, n, n_words, n_escapes = _HEAD.unpack_from(data)
    if magic != _MAGIC:
        raise ValueError("not a packed list of numbers")
    blocks = -(-n // BLOCK)
    last_block = blocks if last_block is None else min(last_block, blocks)
    if first_block >= last_block:
        return np.zeros(0, np.uint64)
    at = _HEAD.size
    offsets = np.append(np.frombuffer(data, np.uint32, blocks, at), np.uint32(n_words)).astype(np.int64)
    at += 4 * blocks
    words = np.frombuffer(data, np.uint64, n_words, at)[offsets[first_block]:offsets[last_block]]
    at += 8 * n_words
    start, end = first_block * BLOCK, min(last_block * BLOCK, n)
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selectors]
    first = np.cumsum(counts) - counts
    values = np.zeros(end - start, np.uint64)
    for selector, (count, width) in enumerate(LAYOUTS):
        if width:
            own = np.flatnonzero(selectors == selector)
            for k in range(count if len(own) else 0):
                values[first[own] + k] = (words[own] >> np.uint64(k * width)) & np.uint64((1 << width) - 1)
    if n_escapes:
        where = np.frombuffer(data, np.uint64, n_escapes, at).astype(np.int64)
        large = np.frombuffer(data, np.uint64, n_escapes, at + 8 * n_escapes)
        own = (where >= start) & (where < end)
        values[where[own] - start] = large[own]
    return values
