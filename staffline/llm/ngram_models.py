"""Interpolated Kneser-Ney n-gram models of several classes, kept in sorted hash arrays.

All classes share one table per order: a sorted array of 64-bit gram hashes beside a matrix of
discounted probabilities, one column per class, and the same for context hashes and their backoff
weights. One binary search therefore serves every class.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from staffline.llm.common import mix64


def gram_hash(grams: np.ndarray) -> np.ndarray:
    """Hash each row of a matrix of symbols; rows of different lengths hash differently."""
    out = np.full(len(grams), grams.shape[1] + 1, dtype=np.uint64)
    for column in range(grams.shape[1]):
        out = mix64(out * np.uint64(0x9E3779B97F4A7C15) + grams[:, column].astype(np.uint64))
    return out


def count_grams(grams: np.ndarray, classes: np.ndarray, counts: np.ndarray, n_classes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct grams of each class with their counts, in the form that ``ClassModels`` takes."""
    keys, first, place = np.unique(gram_hash(grams), return_index=True, return_inverse=True)
    total = np.bincount(place * n_classes + classes, counts, len(keys) * n_classes)
    held = np.flatnonzero(total)
    return grams[first[held // n_classes]], held % n_classes, total[held]


def _matching(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class _Order:
    grams: np.ndarray
    discounted: np.ndarray
    contexts: np.ndarray
    backoff: np.ndarray


class ClassModels:
    """Kneser-Ney models of ``n_classes`` classes over grams of equal length.

    The highest order uses counts; lower orders count the distinct symbols seen before a gram.
    Below single symbols lies a uniform distribution over ``n_symbols``.
    """

    def __init__(self, grams: np.ndarray, classes: np.ndarray, counts: np.ndarray, n_classes: int, n_symbols: int):
        self.order, self.n_classes, self.n_symbols = grams.shape[1], n_classes, n_symbols
        self.orders: list[_Order] = []
        keys, first, place = np.unique(gram_hash(grams), return_index=True, return_inverse=True)
        table = np.zeros((len(keys), n_classes))
        np.add.at(table, (place, classes), counts)
        grams = seen = grams[first]
        while True:
            self.orders.insert(0, self._discount(keys, grams, table))
            if grams.shape[1] == 1:
                break
            lower = grams[:, 1:]
            keys, first, place = np.unique(gram_hash(lower), return_index=True, return_inverse=True)
            continued = np.zeros((len(keys), n_classes))
            np.add.at(continued, place, table > 0)
            grams, table = lower[first], continued
        # Grams seen whole are the common case, so their final values are kept ready.
        self.whole = self._interpolated(seen)

    @staticmethod
    def _discount(keys: np.ndarray, grams: np.ndarray, table: np.ndarray) -> _Order:
        once, twice = (table == 1).sum(axis=0), (table == 2).sum(axis=0)
        # A class of one short text has seen everything once; some of that must count.
        discount = np.where(once + twice > 0, np.minimum(np.maximum(once, 1) / np.maximum(once + 2.0 * twice, 1.5), 0.9), 0.5)
        contexts, place = np.unique(gram_hash(grams[:, :-1]), return_inverse=True)
        total, kinds = np.zeros((2, len(contexts), table.shape[1]))
        np.add.at(total, place, table)
        np.add.at(kinds, place, table > 0)
        backoff = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        discounted = np.maximum(table - discount, 0) / np.maximum(total[place], 1)
        return _Order(keys, discounted.astype(np.float32), contexts, backoff.astype(np.float32))

    def log_probability(self, grams: np.ndarray) -> np.ndarray:
        """Natural log probability of each gram's last symbol after the others, per class."""
        at, seen = _matching(self.orders[-1].grams, gram_hash(grams))
        out = self.whole[at]
        out[~seen] = self._interpolated(grams[~seen])
        return out

    def _interpolated(self, grams: np.ndarray) -> np.ndarray:
        p = np.full((len(grams), self.n_classes), 1.0 / self.n_symbols, dtype=np.float32)
        for length, order in enumerate(self.orders, 1):
            suffix = grams[:, self.order - length:]
            at, seen = _matching(order.contexts, gram_hash(suffix[:, :-1]))
            p *= np.where(seen[:, None], order.backoff[at], np.float32(1))
            at, seen = _matching(order.grams, gram_hash(suffix))
            p += np.where(seen[:, None], order.discounted[at], np.float32(0))
        return np.log(p)
