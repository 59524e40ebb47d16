"""Packed R-trees over count vectors, used to find candidate sets that may be similar to a probe set.

Within each shingle group, two sets share at most the smaller of their counts. The sum of element-wise minima is
therefore an upper bound on their overlap, and the sum of maxima is a lower bound on their union. The corners of
a bounding box give the same bounds for every point inside it, so entire subtrees can be pruned.

Most trees are tiny, so each task builds and traverses all of its trees together, one level at a time.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from lotlake.llm.shingles import Similarity
from lotlake.llm.word_arrays import concat_ranges

_FANOUT = 8
_PROBE_BATCH_SIZE = 128


class Points(NamedTuple):
    """Parallel arrays holding each set's ``tree`` ID, count vector and upper bound on overlap with any other set."""

    tree: np.ndarray
    vectors: np.ndarray
    most_shared: np.ndarray

    def pick(self, indices: np.ndarray) -> "Points":
        return Points(*(values[indices] for values in self))


class _Level(NamedTuple):
    """Bounding boxes at one level of all trees. Box ``i`` has ``n_children[i]`` children from ``first_child[i]``."""

    tree: np.ndarray
    low: np.ndarray
    high: np.ndarray
    smallest_size: np.ndarray
    most_shared: np.ndarray
    first_child: np.ndarray | None = None
    n_children: np.ndarray | None = None

    def parents(self) -> "_Level":
        index_in_tree = np.arange(len(self.tree)) - np.searchsorted(
            self.tree, self.tree
        )
        group_starts = np.flatnonzero(index_in_tree % _FANOUT == 0)
        return _Level(
            tree=self.tree[group_starts],
            low=np.minimum.reduceat(self.low, group_starts),
            high=np.maximum.reduceat(self.high, group_starts),
            smallest_size=np.minimum.reduceat(self.smallest_size, group_starts),
            most_shared=np.maximum.reduceat(self.most_shared, group_starts),
            first_child=group_starts,
            n_children=np.diff(group_starts, append=len(self.tree)),
        )


class RTreeForest:
    """One R-tree per tree ID, bulk-loaded bottom-up so that sets of similar size are adjacent."""

    def __init__(self, points: Points):
        sizes = points.vectors.sum(axis=1)
        self._order = np.lexsort((points.vectors[:, 0], sizes, points.tree))
        tree_ids, vectors, max_overlap = points.pick(self._order)
        self._levels = [
            _Level(tree_ids, vectors, vectors, sizes[self._order], max_overlap)
        ]
        while not np.diff(self._levels[0].tree).all():
            self._levels.insert(0, self._levels[0].parents())

    def search(
        self, probes: Points, similarity: Similarity
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (probe indices, point indices) for the same-tree pairs that the bounds cannot prune."""
        root_tree_ids = self._levels[0].tree
        sizes = probes.vectors.sum(axis=1)
        searchable = np.flatnonzero(np.isin(probes.tree, root_tree_ids))
        for start in range(0, len(searchable), _PROBE_BATCH_SIZE):
            probe_idx = searchable[start : start + _PROBE_BATCH_SIZE]
            box_idx = np.searchsorted(root_tree_ids, probes.tree[probe_idx])
            for level in self._levels:
                vectors = probes.vectors[probe_idx]
                overlap = np.minimum(vectors, level.high[box_idx]).sum(axis=1)
                overlap = np.minimum.reduce(
                    [overlap, probes.most_shared[probe_idx], level.most_shared[box_idx]]
                )
                union = np.maximum(vectors, level.low[box_idx]).sum(axis=1)
                union = np.maximum(
                    union, sizes[probe_idx] + level.smallest_size[box_idx] - overlap
                )
                is_candidate = similarity.is_reached(overlap, union)
                probe_idx = probe_idx[is_candidate]
                box_idx = box_idx[is_candidate]
                if level.first_child is not None:
                    n_children = level.n_children[box_idx]
                    probe_idx = np.repeat(probe_idx, n_children)
                    box_idx = concat_ranges(level.first_child[box_idx], n_children)
            yield probe_idx, self._order[box_idx]
