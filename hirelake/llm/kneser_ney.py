"""Character-level interpolated Kneser-Ney models (Chen and Goodman, 1998), stored in sorted arrays of hashes.

An n-gram hash packs 16 bits per character, with the last character in the lowest bits. A right shift therefore gives
the context and a bit mask gives the next shorter suffix, so one array of hashes serves all orders.
"""

from dataclasses import dataclass

import numpy as np

ORDER = 4
SYMBOL_BITS = 16
DEFAULT_DISCOUNT = 0.75


def ngram_hashes(
    symbols: np.ndarray, offsets: np.ndarray, pad_symbol: int
) -> np.ndarray:
    """Return the hash of the n-gram ending at each 16-bit symbol. Each sequence is left-padded with ``pad_symbol``."""
    padded = np.insert(symbols, np.repeat(offsets[:-1], ORDER - 1), pad_symbol).astype(
        np.uint64
    )
    hashes = padded.copy()
    for lag in range(1, ORDER):
        hashes[lag:] |= padded[:-lag] << np.uint64(lag * SYMBOL_BITS)
    pad_starts = offsets[:-1] + (ORDER - 1) * np.arange(len(offsets) - 1)
    return np.delete(hashes, (pad_starts[:, None] + np.arange(ORDER - 1)).ravel())


@dataclass(frozen=True)
class _SortedLookupTable:
    hashes: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        indices = np.minimum(self.hashes.searchsorted(hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


class KneserNey:
    """A Kneser-Ney model estimated from the counts of distinct highest-order n-grams. Requires at least one n-gram.

    Each order stores the discounted probability of every n-gram and the backoff weight of every context. Lower
    orders use continuation counts (the number of distinct preceding characters) instead of occurrence counts.
    """

    def __init__(self, hashes: np.ndarray, counts: np.ndarray):
        self._orders: list[tuple[_SortedLookupTable, _SortedLookupTable]] = []
        hashes, counts = np.sort(hashes), counts[hashes.argsort()]
        for order in range(ORDER, 0, -1):
            contexts, context_indices, n_successors = np.unique(
                _context(hashes), return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_indices, counts)
            discount = _estimate_discount(counts)
            discounted_probs = _SortedLookupTable(
                hashes,
                ((counts - discount) / totals[context_indices]).astype(np.float32),
            )
            backoff_weights = _SortedLookupTable(
                contexts, (discount * n_successors / totals).astype(np.float32)
            )
            self._orders.insert(0, (discounted_probs, backoff_weights))
            hashes, counts = np.unique(_suffix(hashes, order - 1), return_counts=True)

    def bits(self, hashes: np.ndarray) -> np.ndarray:
        """Return the surprisal, in bits, of each n-gram's last character given its context."""
        probs = np.full(len(hashes), 2.0**-SYMBOL_BITS)
        for order, (discounted_probs, backoff_weights) in enumerate(
            self._orders, start=1
        ):
            ngrams = _suffix(hashes, order)
            probs = (
                discounted_probs.get(ngrams, 0)
                + backoff_weights.get(_context(ngrams), 1) * probs
            )
        return -np.log2(probs)


def _context(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(SYMBOL_BITS)


def _suffix(hashes: np.ndarray, order: int) -> np.ndarray:
    return hashes & np.uint64((1 << order * SYMBOL_BITS) - 1)


def _estimate_discount(counts: np.ndarray) -> float:
    """Estimate the discount with Ney's formula, from the numbers of n-grams seen exactly once and twice."""
    n1, n2 = np.sum(counts == 1), np.sum(counts == 2)
    return n1 / (n1 + 2 * n2) if n1 and n2 else DEFAULT_DISCOUNT
