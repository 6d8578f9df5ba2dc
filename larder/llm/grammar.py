"""Re-Pair compression of token ids: frequent neighbouring pairs become new symbols, again and again.

A grammar holds one rule per new symbol, a pair of older symbols, and how many ids each symbol
stands for.  With these lengths any stretch of ids is found without expanding what lies before it.
"""

from __future__ import annotations

import numpy as np


def _chosen_pairs(symbols: np.ndarray, end: int, least: int, most: int) -> np.ndarray:
    """Frequent pairs that can all be replaced in one pass: no symbol ends one and begins another."""
    left, right = symbols[:-1].astype(np.uint64), symbols[1:].astype(np.uint64)
    inside = (left != end) & (right != end)
    pairs, counts = np.unique((left[inside] << np.uint64(32)) | right[inside], return_counts=True)
    frequent = counts >= least
    pairs, counts = pairs[frequent], counts[frequent]
    order = np.argsort(-counts, kind="stable")[: 4 * most]
    firsts, seconds, chosen = set(), set(), []
    for pair in pairs[order].tolist():
        one, two = pair >> 32, pair & 0xFFFFFFFF
        if one not in seconds and two not in firsts and (one != two or one not in firsts and one not in seconds):
            firsts.add(one)
            seconds.add(two)
            chosen.append(pair)
            if len(chosen) == most:
                break
    return np.array(sorted(chosen), dtype=np.uint64)


def compress(ids: np.ndarray, first_free: int, end: int = 0, least: int = 8, most: int = 4096):
    """Symbols and rules (pairs) for ``ids``; rule ``i`` defines symbol ``first_free + i``.

    Pairs never include ``end``, so every document stays a stretch of its own.  Each pass replaces up to
    ``most`` pairs; passes go on until no pair occurs ``least`` times.
    """
    symbols = np.asarray(ids, dtype=np.uint32)
    rules = [np.empty((0, 2), dtype=np.uint32)]
    while True:
        chosen = _chosen_pairs(symbols, end, least, most) if len(symbols) > 1 else np.empty(0)
        if not len(chosen):
            break
        # Few places hold both a first and a second symbol of the chosen pairs; only those are looked up.
        begins, ends = np.zeros((2, int(symbols.max()) + 1), dtype=bool)
        begins[chosen >> np.uint64(32)] = ends[chosen & np.uint64(0xFFFFFFFF)] = True
        at = np.flatnonzero(begins[symbols[:-1]] & ends[symbols[1:]])
        codes = (symbols[at].astype(np.uint64) << np.uint64(32)) | symbols[at + 1]
        index = np.minimum(np.searchsorted(chosen, codes), len(chosen) - 1)
        found = chosen[index] == codes
        at, index = at[found], index[found]
        # Matches overlap only in runs of one symbol: take every second one of a run.
        starts = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        run_start = np.repeat(at[starts], np.diff(np.append(starts, len(at))))
        second = (at - run_start) % 2 == 0
        at = at[second]
        symbols = symbols.copy()
        symbols[at] = first_free + sum(map(len, rules)) + index[second]
        symbols = np.delete(symbols, at + 1)
        rules.append(np.stack([chosen >> np.uint64(32), chosen & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32))
    return symbols, np.concatenate(rules)


def lengths(rules: np.ndarray, first_free: int) -> np.ndarray:
    """How many ids each rule's symbol stands for."""
    sizes = np.ones(len(rules), dtype=np.int64)
    for i, (one, two) in enumerate(rules.tolist()):
        sizes[i] = sum(sizes[x - first_free] if x >= first_free else 1 for x in (one, two))
    return sizes


def expand(symbols: np.ndarray, rules: np.ndarray, first_free: int) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    symbols = np.asarray(symbols, dtype=np.uint32)
    while len(symbols) and symbols.max() >= first_free:
        compound = symbols >= first_free
        where = np.cumsum(compound + 1) - (compound + 1)
        out = np.empty(len(symbols) + int(compound.sum()), dtype=np.uint32)
        out[where] = symbols
        pairs = rules[symbols[compound] - first_free]
        out[where[compound]], out[where[compound] + 1] = pairs[:, 0], pairs[:, 1]
        symbols = out
    return symbols


def expand_range(symbols: np.ndarray, rules: np.ndarray, sizes: np.ndarray, first_free: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` (excluded), expanding only the symbols that reach into that range."""
    compound = symbols >= first_free
    each = np.ones(len(symbols), dtype=np.int64)
    each[compound] = sizes[symbols[compound] - first_free]
    ends = np.cumsum(each)
    first, last = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop, side="left")
    skipped = int(ends[first - 1]) if first else 0
    return expand(symbols[first : last + 1], rules, first_free)[start - skipped : stop - skipped]
