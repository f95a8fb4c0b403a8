"""A random projection forest that is small enough to serialize with every task."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np

_MIN_POINTS_PER_BRANCH = 8


@dataclass(frozen=True)
class Forest:
    """Complete binary trees in which each level projects onto one random direction.

    In the upper levels, where there are enough training points, each node has its own split threshold. These
    levels end in *branches*. Below a branch, all nodes on the same level share one threshold, so a forest of
    bounded size can have any number of leaves.

    Nodes use 1-based heap indexing. Leaf IDs are consecutive across the forest, in tree order.
    """

    directions: np.ndarray  # Axes: (tree, level, component)
    cuts: np.ndarray  # Axes: (tree, node)
    shared_cuts: np.ndarray  # Axes: (tree, branch, level below the branch)
    fitted_leaves: (
        np.ndarray
    )  # Leaf ID of each training point in the first tree, sorted ascending

    @classmethod
    def fit(cls, points: np.ndarray, trees: int, depth: int, seed: int) -> "Forest":
        """Fit a forest, splitting upper nodes at their median and lower levels at their branch's mean.

        Directions within a tree are orthogonal as far as the dimensionality allows.
        """
        rng = np.random.default_rng(seed)
        dim = points.shape[1]
        directions = np.zeros((trees, depth, dim))
        for tree in directions:
            for start in range(0, depth, dim):
                levels = tree[start : start + dim]
                levels[:] = np.linalg.qr(rng.standard_normal(levels.T.shape)).Q.T
        upper_depth = min(
            depth, max(len(points) // _MIN_POINTS_PER_BRANCH, 1).bit_length() - 1
        )
        shape = trees, 1 << upper_depth
        forest = cls(
            directions,
            np.zeros(shape),
            np.zeros((*shape, depth - upper_depth)),
            np.zeros(len(points), np.int64),
        )
        for cuts, shared_cuts, projections in zip(
            forest.cuts, forest.shared_cuts, forest._project(points).swapaxes(0, 1)
        ):
            node = np.ones(len(points), np.int64)
            for coords in projections.T[:upper_depth]:
                order = np.lexsort((coords, node))
                nodes, starts, sizes = np.unique(
                    node[order], return_index=True, return_counts=True
                )
                cuts[nodes] = (
                    coords[order[starts + (sizes - 1) // 2]]
                    + coords[order[starts + sizes // 2]]
                ) / 2
                node = 2 * node + (coords > cuts[node])
            branch = node - len(cuts)
            np.add.at(
                shared_cuts,
                branch,
                projections[:, upper_depth:] / np.bincount(branch)[branch, None],
            )
        forest.fitted_leaves[:] = np.sort(forest.leaves(points)[:, 0])
        return forest

    @property
    def leaf_count(self) -> int:
        trees, depth, _ = self.directions.shape
        return trees << depth

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf ID of each point in each tree."""
        (trees, branches, lower_depth), depth = (
            self.shared_cuts.shape,
            self.directions.shape[1],
        )
        tree = np.arange(trees)
        node = np.ones((len(points), trees), np.int64)
        for sublevel, coords in enumerate(
            self._project(points).transpose(2, 0, 1), lower_depth - depth
        ):
            cut = (
                self.cuts[tree, node]
                if sublevel < 0
                else self.shared_cuts[tree, (node >> sublevel) - branches, sublevel]
            )
            node = 2 * node + (coords > cut)
        return ((tree - 1) << depth) + node

    def walk(self, point: np.ndarray) -> Iterator[int]:
        """Yield all leaf IDs in best-first order, using one priority queue across all trees.

        A node's priority is the sum of the squared margins of the splits crossed to reach it, which bounds
        the squared distance to any point in that node.
        """
        (trees, branches, lower_depth), depth = (
            self.shared_cuts.shape,
            self.directions.shape[1],
        )
        get_cut = self.cuts.item
        get_shared_cut = self.shared_cuts.item
        projections = self._project(point[None])[0].tolist()
        queue = [(0.0, tree, 1) for tree in range(trees)]
        while queue:
            bound, tree, node = heapq.heappop(queue)
            for level in range(node.bit_length() - 1, depth):
                sublevel = level + lower_depth - depth
                cut = (
                    get_cut(tree, node)
                    if sublevel < 0
                    else get_shared_cut(tree, (node >> sublevel) - branches, sublevel)
                )
                margin = projections[tree][level] - cut
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (bound + margin * margin, tree, node ^ 1))
            yield ((tree - 1) << depth) + node

    def search(self, point: np.ndarray, leaves: int, rows: int) -> list[int]:
        """Return the top `leaves` leaves, plus those of `rows` nearby training points to ensure enough candidates."""
        top_leaves = list(islice(self.walk(point), leaves))
        end = np.searchsorted(self.fitted_leaves, top_leaves[0]) + rows
        return list(
            dict.fromkeys(top_leaves + self.fitted_leaves[:end][-rows:].tolist())
        )

    def visits_until(self, point: np.ndarray, targets: np.ndarray) -> list[int]:
        """Return the number of leaves a traversal from `point` visits to find one of `targets`, two, and so on."""
        remaining, visits = [
            set(leaves) for leaves in self.leaves(targets).tolist()
        ], []
        for visit, leaf in enumerate(self.walk(point), 1):
            remaining = [leaves for leaves in remaining if leaf not in leaves]
            visits += [visit] * (len(targets) - len(remaining) - len(visits))
            if not remaining:
                break
        return visits

    def _project(self, points: np.ndarray) -> np.ndarray:
        # Round to float32 to absorb floating-point differences between matrix products of different shapes,
        # so that a point on a split threshold is assigned to the same side in every batch.
        dim = self.directions.shape[2]
        return (
            np.tensordot(points[:, :dim], self.directions, (1, 2))
            .astype(np.float32)
            .astype(np.float64)
        )
