"""What the embedding operators share: clean vectors and groups of linked ones."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def direction(embedding: str) -> Column:
    """The vector as ``array<double>``, or NULL if it has no direction.

    That is so for a vector that is NULL, empty or zero or holds a NULL, NaN or
    infinite component.
    """
    vector = F.col(embedding).cast("array<double>")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.when(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), vector)


def unit(vectors) -> np.ndarray:
    """A matrix of the vectors, scaled to length one, also where squares would over- or underflow."""
    matrix = np.array([np.asarray(v, float) for v in vectors])
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


class Groups:
    """Sets of linked items 0..n-1; ``root`` has each item's smallest one once settled."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def settle(self) -> np.ndarray:
        while not np.array_equal(up := self.root[self.root], self.root):
            self.root = up
        return self.root

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Link ``a[i]`` with ``b[i]`` for every i."""
        while len(a):
            root = self.settle()
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            apart = low != high
            a, b = a[apart], b[apart]
            np.minimum.at(root, high[apart], low[apart])
