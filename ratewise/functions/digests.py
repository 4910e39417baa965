"""MD5 of many short texts at once, for draws that hash every row several times."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

START = (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476)
SINES = np.floor(np.abs(np.sin(np.arange(1, 65))) * 2.0 ** 32).astype(np.uint32)
SHIFTS = np.repeat([[7, 12, 17, 22], [5, 9, 14, 20], [4, 11, 16, 23], [6, 10, 15, 21]], 4, axis=0).ravel().tolist()


def _first_bytes(words: np.ndarray) -> np.ndarray:
    """First byte of the MD5 of padded messages; ``words`` has one column per message.

    Every step works in place: new arrays for its terms would take several times as long as the arithmetic.
    """
    state = [np.full(words.shape[1], x, np.uint32) for x in START]
    f = np.empty_like(state[0])
    for block in range(0, len(words), 16):
        a, b, c, d = (x.copy() for x in state)
        last = block + 16 == len(words)
        for i in range(61 if last else 64):  # the last three steps don't change the first byte
            if i < 16:  # d ^ (b & (c ^ d))
                g = i
                np.bitwise_xor(c, d, out=f)
                f &= b
                f ^= d
            elif i < 32:  # c ^ (d & (b ^ c))
                g = (5 * i + 1) % 16
                np.bitwise_xor(b, c, out=f)
                f &= d
                f ^= c
            elif i < 48:  # b ^ c ^ d
                g = (3 * i + 5) % 16
                np.bitwise_xor(b, c, out=f)
                f ^= d
            else:  # c ^ (b | ~d)
                g = 7 * i % 16
                np.invert(d, out=f)
                f |= b
                f ^= c
            f += a
            f += SINES[i]
            f += words[block + g]
            np.left_shift(f, SHIFTS[i], out=a)
            f >>= 32 - SHIFTS[i]
            a |= f
            a += b
            a, b, c, d = d, a, b, c
        for total, x in zip(state, (b,) if last else (a, b, c, d), strict=not last):
            total += x
    return (state[0] & 0xFF).astype(np.int16)


def md5_first_bytes(texts: pa.Array, prefixes: Sequence[str]) -> list[np.ndarray]:
    """For each prefix, the first byte of the MD5 of ``prefix + text`` of every text.

    The texts may not be null.
    """
    texts = texts.cast(pa.large_string())
    lengths = pc.binary_length(texts).to_numpy()
    found = [np.zeros(len(texts), np.int16) for _ in prefixes]
    for at, prefix in enumerate(prefixes):
        head = np.frombuffer(prefix.encode(), np.uint8)
        if not at or len(head) != size:
            # Prefixes of one length share the padded messages.
            size = len(head)
            blocks = (size + lengths + 8) // 64 + 1
            groups = []
            for n in np.unique(blocks):
                rows = np.flatnonzero(blocks == n)
                long = lengths[rows]
                # Texts padded to one length lie in memory as the rows of a matrix.
                width = 64 * int(n) - size
                padded = pc.ascii_rpad(texts if len(rows) == len(texts) else texts.take(pa.array(rows)), width, padding="\0")
                messages = np.zeros((len(rows), 64 * n), np.uint8)
                messages[:, size:] = np.frombuffer(padded.buffers()[2], np.uint8, len(rows) * width).reshape(-1, width)
                messages[np.arange(len(rows)), size + long] = 0x80
                messages.view("<u8")[:, -1] = 8 * (size + long)
                groups.append((rows, messages, np.ascontiguousarray(messages.view("<u4").T)))
        for rows, messages, words in groups:
            messages[:, :size] = head
            changed = -(-size // 4)
            words[:changed] = messages.view("<u4")[:, :changed].T
            found[at][rows] = _first_bytes(words)
    return found
