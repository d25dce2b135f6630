"""Prediction by partial matching with static counts: escape method C, with exclusion (Moffat 1990).

An n-gram is packed into an integer. The lowest byte is the predicted byte and the higher bytes are
its context, most recent first. Dropping a context's highest byte gives its parent in the tree.
"""

from dataclasses import dataclass

import numpy as np

ALPHABET_SIZE = 256


@dataclass(frozen=True)
class _ContextLevel:
    """All contexts of one length and their n-grams, with escape and symbol code lengths in bits."""

    contexts: np.ndarray
    escape_bits: np.ndarray
    grams: np.ndarray
    gram_bits: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """The contexts observed in one language, indexed by context length starting at 0."""

    levels: tuple[_ContextLevel, ...]

    @classmethod
    def of(
        cls, full_grams: np.ndarray, full_counts: np.ndarray, order: int
    ) -> "ContextTree":
        """Build a tree from the counts of distinct n-grams with ``order`` bytes of context each."""
        levels = []
        parent_counts = None
        parent_totals = None
        for length in range(order + 1):
            grams, inverse = np.unique(
                _last_bytes(full_grams, length + 1), return_inverse=True
            )
            counts = np.bincount(inverse, full_counts)
            contexts, context_ids = np.unique(grams >> 8, return_inverse=True)
            escapes = np.bincount(context_ids)
            totals = np.bincount(context_ids, counts) + escapes
            # After an escape, bytes seen in this context are excluded. That rescales every other
            # byte in the parent context equally, so the factor is applied to the escape cost here.
            if levels:
                parents = np.searchsorted(levels[-1].grams, _last_bytes(grams, length))
                excluded = np.bincount(
                    context_ids, parent_counts[parents] / parent_totals[parents]
                )
            else:
                excluded = np.minimum(escapes, ALPHABET_SIZE - 1) / ALPHABET_SIZE
            escape_bits = np.log2(totals / escapes * (1 - excluded))
            parent_counts = counts
            parent_totals = totals[context_ids]
            levels.append(
                _ContextLevel(
                    contexts, escape_bits, grams, np.log2(parent_totals / counts)
                )
            )
        return cls(tuple(levels))

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the exact code length in bits of each n-gram's last byte, including escapes."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        for length, level in reversed(list(enumerate(self.levels))):
            suffixes = _last_bytes(grams[pending], length + 1)
            indices, gram_found = _search_sorted(level.grams, suffixes)
            bits[pending[gram_found]] += level.gram_bits[indices[gram_found]]
            pending = pending[~gram_found]
            indices, context_found = _search_sorted(
                level.contexts, suffixes[~gram_found] >> 8
            )
            bits[pending[context_found]] += level.escape_bits[indices[context_found]]
        bits[pending] += np.log2(ALPHABET_SIZE)
        return bits


def _last_bytes(grams: np.ndarray, n_bytes: int) -> np.ndarray:
    return grams & (ALPHABET_SIZE**n_bytes - 1)


def _search_sorted(
    keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return indices, keys[indices] == query_keys
