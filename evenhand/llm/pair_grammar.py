"""Re-Pair compression of sequences of token ids, with numpy.

The commonest pairs of neighbouring symbols become new symbols, again and again.
What is stored is the shortened sequence, the pair behind each new symbol and how
many ids each of them stands for, so that a part can be found and expanded alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LEAST_COUNT = 16
#: Places with rare pairs are sorted out once the others are less than this share.
FEW_RARE = 0.5
SLOT_BITS = 20


@dataclass
class Grammar:
    """``symbols`` below ``first_rule`` are ids; symbol ``first_rule + i`` stands for the pair ``rules[i]``."""

    first_rule: int
    rules: np.ndarray  # two symbols a row; a rule uses earlier symbols only
    lengths: np.ndarray  # number of ids behind each rule
    symbols: np.ndarray

    def sizes(self) -> np.ndarray:
        """The number of ids behind each symbol of the sequence."""
        is_rule = self.symbols >= self.first_rule
        out = np.ones(len(self.symbols), np.int64)
        out[is_rule] = self.lengths[self.symbols[is_rule] - self.first_rule]
        return out

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """The ids behind the symbols from ``start`` to ``stop``.

        Each rule among them is expanded once, and copied to its places.
        """
        part = Grammar(self.first_rule, self.rules, self.lengths, self.symbols[start:stop])
        sizes = part.sizes()
        out = np.repeat(part.symbols.astype(np.uint32), sizes)
        is_rule = part.symbols >= self.first_rule
        used, which = np.unique(part.symbols[is_rule], return_inverse=True)
        if len(used):
            lengths = self.lengths[used - self.first_rule].astype(np.int64)
            sources, places = (np.cumsum(lengths) - lengths)[which], (np.cumsum(sizes) - sizes)[is_rule]
            inside = np.flatnonzero(np.repeat(is_rule, sizes))
            out[inside] = self._unfold(used)[inside + np.repeat(sources - places, sizes[is_rule])]
        return out

    def _unfold(self, symbols: np.ndarray) -> np.ndarray:
        """The ids behind ``symbols``, replacing all rules by their pairs until none is left."""
        symbols = symbols.astype(np.int64)
        while len(symbols) and symbols.max() >= self.first_rule:
            is_rule = symbols >= self.first_rule
            places = np.cumsum(is_rule + 1) - is_rule - 1
            out = np.empty(len(symbols) + int(is_rule.sum()), np.int64)
            out[places] = symbols
            pairs = self.rules[symbols[is_rule] - self.first_rule]
            out[places[is_rule]], out[places[is_rule] + 1] = pairs[:, 0], pairs[:, 1]
            symbols = out
        return symbols


def compress(ids: np.ndarray, first_rule: int, end_id: int) -> Grammar:
    """Compress ``ids``, all below ``first_rule``; no rule reaches across an ``end_id``.

    Each pass gives one new symbol to the commonest successor of every symbol, where
    the pair occurs ``LEAST_COUNT`` times or more, and replaces pairs from left to
    right. Passes end when no such pair is left, or no number for a new symbol.

    A pair of earlier symbols only gets rarer. So a place whose pair was too rare is
    not counted again before one of its two symbols is replaced.
    """
    narrow = first_rule < 1 << 16
    code, half = (np.uint32, 16) if narrow else (np.uint64, 32)
    symbols = ids.astype(np.uint16 if narrow else np.uint32)
    rules, lengths = np.zeros((0, 2), np.uint32), np.zeros(0, np.uint32)
    counted = (symbols != end_id)[:-1] & (symbols != end_id)[1:]
    while True:
        size = first_rule + len(rules)
        places = np.flatnonzero(counted)
        left, right = symbols[places], symbols[1:][places]
        pairs = left.astype(code) << code(half) | right
        common, n_common, new = _commonest_pairs(pairs, half)
        new = new[: (1 << half) - 1 - size]
        if not len(new):
            break
        if n_common < FEW_RARE * len(pairs):
            # A rare pair that shares a slot with a common one is counted again, which changes nothing.
            is_common = np.zeros(1 << SLOT_BITS, bool)
            is_common[_slots(common)] = True
            still = is_common[_slots(pairs)]
            counted[places[~still]] = False
            places, left, right = places[still], left[still], right[still]

        rule, partner = np.zeros(size, symbols.dtype), np.full(size, end_id, symbols.dtype)
        rule[new[:, 0]], partner[new[:, 0]] = np.arange(size, size + len(new)), new[:, 1]
        rules, lengths = np.concatenate([rules, new]), np.concatenate([lengths, _lengths(new, first_rule, lengths)])

        match = places[partner[left] == right]
        joined = np.concatenate([[False], np.diff(match) == 1])  # overlaps the match before
        place = np.arange(len(match))
        match = match[(place - np.maximum.accumulate(np.where(joined, 0, place))) % 2 == 0]
        symbols[match] = rule[symbols[match]]
        keep = np.ones(len(symbols), bool)
        keep[match + 1] = False
        symbols = symbols[keep]
        counted = np.append(counted, False)[keep][:-1]
        changed = match - np.arange(len(match))
        changed = np.concatenate([changed, changed - 1])
        changed = changed[(changed >= 0) & (changed < len(counted))]
        counted[changed] = (symbols[changed] != end_id) & (symbols[changed + 1] != end_id)
    return Grammar(first_rule, rules, lengths, symbols)


def _slots(pairs: np.ndarray) -> np.ndarray:
    """A slot for each pair, spread by a multiplication that overflows."""
    bits = 8 * pairs.itemsize
    return pairs * pairs.dtype.type(0x9E3779B97F4A7C15 >> (64 - bits) | 1) >> pairs.dtype.type(bits - SLOT_BITS)


def _commonest_pairs(pairs: np.ndarray, half: int) -> tuple[np.ndarray, int, np.ndarray]:
    """All common pairs in order, at how many places they are, and the commonest one of each first
    symbol as rows, the commonest pair first."""
    pairs = np.sort(pairs)
    edges = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1], [True]])[: len(pairs) + 1])
    counts = np.diff(edges)
    frequent = np.flatnonzero(counts >= LEAST_COUNT)
    common, counts = pairs[edges[frequent]], counts[frequent]
    order = np.argsort(-counts, kind="stable")
    left, right = (common[order] >> half).astype(np.int64), (common[order] & ((1 << half) - 1)).astype(np.int64)
    first = np.sort(np.unique(left, return_index=True)[1])
    return common, int(counts.sum()), np.stack([left[first], right[first]], axis=1).astype(np.uint32)


def _lengths(pairs: np.ndarray, first_rule: int, lengths: np.ndarray) -> np.ndarray:
    known = np.concatenate([[1], lengths]).astype(np.uint32)
    return known[np.maximum(pairs.astype(np.int64) - first_rule + 1, 0)].sum(axis=1, dtype=np.uint32)
