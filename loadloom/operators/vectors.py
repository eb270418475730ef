"""NumPy routines for nearest-neighbour search, each run on a bounded set of vectors within a single task."""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Tree(NamedTuple):
    """The top levels of a random-projection tree in heap layout: node ``n`` has children ``2n + 1`` and ``2n + 2``."""

    directions: np.ndarray
    medians: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int, rng: np.random.Generator) -> "Tree":
        """Fit ``depth`` levels of median splits. The sample must have at least ``2 ** depth`` points."""
        partitions, directions, medians = [sample], [], []
        for node in range(2**depth - 1):
            direction, order = _sort_by_random_projection(partitions[node], rng)
            lower, upper = np.array_split(partitions[node][order], 2)
            partitions += [lower, upper]
            directions.append(direction)
            medians.append((lower[-1] + upper[0]) @ direction / 2)
        return cls(np.array(directions), np.array(medians))

    def cells(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the bottom-level node that contains each point."""
        nodes = np.zeros(len(points), np.int64)
        for _ in range(len(self.medians).bit_length()):
            nodes = (
                2 * nodes
                + 1
                + ((points * self.directions[nodes]).sum(axis=1) > self.medians[nodes])
            )
        return nodes


def partition_into_leaves(
    points: np.ndarray, limit: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Bisect the points by random projection until no leaf exceeds ``limit``, and yield each leaf's point indices."""
    stack = [np.arange(len(points))]
    while stack:
        if len(indices := stack.pop()) <= limit:
            yield indices
        else:
            stack += np.array_split(
                indices[_sort_by_random_projection(points[indices], rng)[1]], 2
            )


def squared_distances(points: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances for a matrix of points or a batch of them, with infinity on the diagonal."""
    centred = points - points[..., :1, :]
    squared_norms = (centred**2).sum(axis=-1)
    distances = (
        squared_norms[..., None]
        + squared_norms[..., None, :]
        - 2 * centred @ centred.swapaxes(-1, -2)
    )
    diagonal = np.arange(points.shape[-2])
    distances[..., diagonal, diagonal] = np.inf
    return distances


def _sort_by_random_projection(
    points: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    start, end = rng.choice(points, 2, replace=False)
    return end - start, np.argsort(points @ (end - start), kind="stable")
