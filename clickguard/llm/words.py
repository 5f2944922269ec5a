"""Word spans and word hashes of whole Arrow text columns, computed with numpy.

Words are runs of digits, ASCII letters (lower-cased) and non-ASCII characters.
The functions work on the UTF-8 bytes that Arrow already holds, in blocks of
bounded size, so a task needs little memory beside its batch however long a
text is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
BATCH_BYTES = 1 << 23

# Odd multipliers of the polynomial hashes, and the inverse of the first modulo 2**64.
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = np.uint64(0xD6E8FEB86659FD93)
BYTE_BASE_INVERSE = pow(BYTE_BASE, -1, 1 << 64)


def _normal_bytes() -> np.ndarray:
    """The lower-cased byte for every byte of a word, 0 for every separator."""
    table = np.zeros(256, np.uint8)
    table[0x80:] = np.arange(0x80, 0x100)
    table[ord("0") : ord("9") + 1] = np.arange(ord("0"), ord("9") + 1)
    table[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
    table[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
    return table


NORMAL = _normal_bytes()
# The same, but only blanks and control characters separate.
SIGNS = np.where((NORMAL == 0) & (np.arange(256) > ord(" ")), np.arange(256), NORMAL).astype(np.uint8)
# First two bytes of characters that are words of their own: scripts without spaces, and symbols.
_ALONE = np.zeros(1 << 16, bool)
for _first, _last in ((0xE0B8, 0xE0BF), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE280, 0xE9BF), (0xEFBC, 0xEFBF), (0xF090, 0xF4BF)):
    _ALONE[_first : _last + 1] = True
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64; kept for later calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


@dataclass
class Words:
    """Words of a text column: row, byte span within ``data``, and hash."""

    data: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def text(self, first: int, last: int) -> bytes:
        """Normalised words ``first`` to ``last`` (exclusive), joined by spaces."""
        spans = zip(self.start[first:last], self.end[first:last])
        return b" ".join(NORMAL[self.data[a:b]].tobytes() for a, b in spans)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and its row offsets; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), offsets


def small_batches(batches: Iterable[pa.RecordBatch], text_col: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``BATCH_BYTES`` of text, so that word tables stay small."""
    for batch in batches:
        offsets = text_bytes(batch.column(text_col))[1]
        cuts = np.flatnonzero(np.diff((offsets[1:] - offsets[0]) // BATCH_BYTES)) + 1
        for begin, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            yield batch.slice(begin, end - begin)


def _block_ends(data: np.ndarray, begin: int, stop: int):
    """Cut a byte range into blocks that end at a separator, or at the range's end."""
    while begin < stop:
        end = min(begin + BLOCK_BYTES, stop)
        while end < stop:
            gap = np.flatnonzero(NORMAL[data[begin:end]] == 0)
            if len(gap):
                end = begin + int(gap[-1]) + 1
                break
            end = min(end + BLOCK_BYTES, stop)  # one word longer than a block
        yield begin, end
        begin = end


def _sign_edges(data: np.ndarray) -> np.ndarray:
    """Where characters that are words of their own begin and end."""
    symbol = np.flatnonzero((SIGNS[data] != 0) & (NORMAL[data] == 0))
    lead = np.flatnonzero(data[:-1] >= 0xE0)
    lead = lead[_ALONE[data[lead].astype(np.int64) << 8 | data[lead + 1]]]
    return np.concatenate([symbol, symbol + 1, lead, lead + 3 + (data[lead] >= 0xF0)])


def find_words(column: pa.Array, signs: bool = False) -> Words:
    """All words of a text column, in order.

    With ``signs``, each punctuation mark, symbol and character of a script
    without spaces is a word too.
    """
    table = SIGNS if signs else NORMAL
    data, offsets = text_bytes(column)
    starts, ends, hashes = [], [], []
    for begin, end in _block_ends(data, int(offsets[0]), int(offsets[-1])):
        block = table[data[begin:end]]
        inside = np.zeros(len(block) + 2, np.int8)
        inside[1:-1] = block != 0
        step = np.diff(inside)
        # A row's first byte starts a word even if the row before it ended in one.
        rows = offsets[np.searchsorted(offsets, begin, "right") : np.searchsorted(offsets, end, "left")] - begin
        rows = np.unique(np.concatenate([rows, _sign_edges(data[begin:end])]) if signs else rows)
        rows = rows[rows < len(block)]
        joined = rows[(inside[rows] == 1) & (inside[rows + 1] == 1)]
        start = np.flatnonzero(step == 1)
        stop = np.flatnonzero(step == -1)
        if len(joined):
            start = np.sort(np.concatenate([start, joined]))
            stop = np.sort(np.concatenate([stop, joined]))
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(block * powers(BYTE_BASE, len(block)), out=sums[1:])
        hashes.append((sums[stop] - sums[start]) * powers(BYTE_BASE_INVERSE, len(block) + 1)[start])
        starts.append(start + begin)
        ends.append(stop + begin)
    start, end, code = (
        np.concatenate(x) if x else np.zeros(0, kind)
        for x, kind in ((starts, np.int64), (ends, np.int64), (hashes, np.uint64))
    )
    row = np.searchsorted(offsets, start, "right") - 1
    return Words(data, row, start, end, mix(code))


def mix(code: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit hash over the others."""
    code = (code ^ (code >> np.uint64(32))) * np.uint64(0xFF51AFD7ED558CCD)
    return code ^ (code >> np.uint64(29))


def window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive words; windows may cross rows."""
    count = max(0, len(words) - n + 1)
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out = out * WORD_BASE + words[k : k + count]
    return out
