"""A BK-tree over 64-bit fingerprints, with vectorized level-by-level construction and search."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_NUM_DISTANCES = 65
_PROBES_PER_STEP = 512


@dataclass(frozen=True)
class BKTree:
    """Node ``n`` stores ``fingerprints[n]`` and has parent ``parents[n]``; node 0 is the root.

    A node's children are keyed by their Hamming distance to it, and every fingerprint in a child's
    subtree is at that same distance from the node.
    """

    fingerprints: np.ndarray
    parents: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray) -> "BKTree":
        """Build a tree from distinct fingerprints, as if inserting them in the given order."""
        parents = np.zeros(len(fingerprints), np.int32)
        pending = np.arange(1, len(fingerprints))
        while len(pending):
            parent_ids = parents[pending]
            edges = parent_ids * _NUM_DISTANCES + hamming_distance(
                fingerprints[pending], fingerprints[parent_ids]
            )
            _, first_indices, edge_ids = np.unique(
                edges, return_index=True, return_inverse=True
            )
            children = pending[first_indices][edge_ids]
            should_descend = children != pending
            pending = pending[should_descend]
            parents[pending] = children[should_descend]
        return cls(fingerprints, parents)

    def search(
        self, probes: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield parallel arrays of probes and their matches within Hamming distance ``radius``.

        By the triangle inequality, only edges whose key is within ``radius`` of the probe's
        distance to the node can lead to a match, so all other edges are pruned.
        """
        children = np.full(
            (len(self.parents), _NUM_DISTANCES + 2 * radius), -1, np.int32
        )
        keys = hamming_distance(self.fingerprints, self.fingerprints[self.parents])
        children[self.parents[1:], keys[1:] + radius] = np.arange(1, len(self.parents))
        child_windows = np.lib.stride_tricks.sliding_window_view(
            children, 2 * radius + 1, axis=1
        )

        for start in range(0, len(probes), _PROBES_PER_STEP):
            active = probes[start : start + _PROBES_PER_STEP]
            nodes = np.zeros(len(active), np.int32)
            while len(active):
                node_fingerprints = self.fingerprints[nodes]
                distances = hamming_distance(active, node_fingerprints)
                yield active[distances <= radius], node_fingerprints[
                    distances <= radius
                ]
                candidates = child_windows[nodes, distances].ravel()
                valid_indices = np.flatnonzero(candidates >= 0)
                active = active[valid_indices // (2 * radius + 1)]
                nodes = candidates[valid_indices]


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))
