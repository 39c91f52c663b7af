"""Words, word hashes and word windows of whole batches of texts, with numpy.

Texts reach Python in Arrow batches. ``text_chunks`` cuts a batch into pieces of
bounded size, and everything else here works on one such piece at a time, so
that memory does not grow with the batch. A word is a run of characters other
than the ASCII blanks (space and the control characters 9 to 13).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18
MOST_TEXTS = 1 << 12
BLANKS = (9, 10, 11, 12, 13, 32)

_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)

is_blank = np.zeros(256, bool)
is_blank[list(BLANKS)] = True
#: For words without punctuation: all but letters, digits and what isn't ASCII.
is_gap = np.ones(256, bool)
is_gap[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_byte_values = np.random.default_rng(20240101).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_folded_values = _byte_values.copy()
_folded_values[65:91] = _byte_values[97:123]

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, at least n of them; kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = 1 << max(n - 1, 1).bit_length()
        have = np.full(size, base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any part of them is usable alone."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def prefix_hashes(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Hashes of all prefixes; ``span_hashes`` takes hashes of spans from them."""
    out = np.zeros(len(data) + 1, np.uint64)
    values = (_folded_values if fold_case else _byte_values)[data]
    values *= powers(_BASE, len(data))[: len(data)]
    np.cumsum(values, out=out[1:])
    return out


def span_hashes(prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start to each end; equal bytes have equal hashes."""
    inverse = powers(_INVERSE, len(prefixes))
    return mix((prefixes[ends] - prefixes[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def gram_hashes(prefixes: np.ndarray, size: int) -> np.ndarray:
    """``span_hashes`` of every span of ``size`` bytes."""
    count = max(0, len(prefixes) - size)
    return mix((prefixes[size:] - prefixes[:count]) * powers(_INVERSE, len(prefixes))[:count] + np.uint64(size))


@dataclass
class TextChunk:
    """Some texts of a batch: their bytes end to end, and where each one starts."""

    first: int  # row of the batch that the first text comes from
    data: np.ndarray  # uint8
    offsets: np.ndarray  # int64, one more than there are texts
    blanks: np.ndarray  # which byte values stand between words

    @property
    def size(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def _bounds(self) -> tuple[np.ndarray, np.ndarray]:
        blank = self.blanks[self.data]
        n = len(blank)
        before, after = np.ones(n, bool), np.ones(n, bool)
        before[1:], after[:-1] = blank[:-1], blank[1:]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < n)]
        before[edges] = True
        after[edges - 1] = True
        return np.flatnonzero(before & ~blank), np.flatnonzero(after & ~blank) + 1

    @property
    def starts(self) -> np.ndarray:
        return self._bounds[0]

    @property
    def ends(self) -> np.ndarray:
        return self._bounds[1]

    @cached_property
    def word_offsets(self) -> np.ndarray:
        """For each text, the index of its first word; one more than there are texts."""
        return np.searchsorted(self.starts, self.offsets)

    def word_hashes(self, fold_case: bool = False) -> np.ndarray:
        return span_hashes(prefix_hashes(self.data, fold_case), self.starts, self.ends)


def text_chunks(
    batch: pa.RecordBatch, column: str = "text", limit: int = CHUNK_BYTES, blanks: np.ndarray = is_blank
) -> Iterator[TextChunk]:
    """The texts of a batch in chunks of at most ``limit`` bytes and 4096 texts; a longer text is a chunk of its own.

    A null text counts as empty.
    """
    texts = batch.column(batch.schema.get_field_index(column)).fill_null("").cast(pa.large_binary())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(texts), first + MOST_TEXTS)
        yield TextChunk(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], blanks)
        first = last


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every window of ``size`` consecutive word hashes, whatever text they are in."""
    count = max(0, len(words) - size + 1)
    out = words[:count].copy()
    for k in range(1, size):
        out *= _STEP
        out += words[k : k + count]
    return mix(out)
