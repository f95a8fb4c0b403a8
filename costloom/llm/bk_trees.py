"""Vectorized BK-trees over distinct 64-bit values, using Hamming distance.

Multiple trees are stored contiguously in two arrays: `values`, and `parents`, the index of each node's parent.
A root is its own parent. A child is keyed by its distance to the parent, which its whole subtree shares.
"""

from collections.abc import Iterator

import numpy as np

BITS = 64
_VISITS_PER_BATCH = 1 << 16


def build_trees(values: np.ndarray, tree_sizes: np.ndarray) -> np.ndarray:
    """Return the `parents` array for consecutive trees of the given sizes, as if values were inserted in order."""
    parents = np.repeat(np.cumsum(tree_sizes) - tree_sizes, tree_sizes)
    pending = np.flatnonzero(parents != np.arange(len(values)))
    while pending.size:
        edge_keys = parents[pending] * (BITS + 1) + np.bitwise_count(
            values[pending] ^ values[parents[pending]]
        )
        _, first_idx, edge_idx = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        children = pending[first_idx][edge_idx]
        is_collision = children != pending
        pending = pending[is_collision]
        parents[pending] = children[is_collision]
    return parents


def search_trees(
    values: np.ndarray,
    parents: np.ndarray,
    queries: np.ndarray,
    roots: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (query, value) pairs within `radius`, searching the tree given by each query's entry in `roots`.

    By the triangle inequality, a query at distance d from a node only needs to follow edges d - radius to
    d + radius. Pairs are yielded in batches of bounded size.
    """
    children = np.flatnonzero(parents != np.arange(len(values)))
    keys = np.bitwise_count(values[children] ^ values[parents[children]])
    # Bit k - 1 of a node's edge mask is set if it has a child at distance k.
    edge_masks = np.zeros(len(values), np.uint64)
    np.bitwise_or.at(
        edge_masks, parents[children], np.uint64(1) << (keys - 1).astype(np.uint64)
    )
    children = children[np.lexsort((keys, parents[children]))]
    first_child = np.searchsorted(parents[children], np.arange(len(values)))
    lower_masks = _edge_masks_up_to(-radius - 1)
    upper_masks = _edge_masks_up_to(radius)

    pending = [(queries, roots)]
    while pending:
        query, node = pending.pop()
        if len(query) > _VISITS_PER_BATCH:
            pending.append((query[_VISITS_PER_BATCH:], node[_VISITS_PER_BATCH:]))
            query = query[:_VISITS_PER_BATCH]
            node = node[:_VISITS_PER_BATCH]
        distance = np.bitwise_count(query ^ values[node])
        is_match = distance <= radius
        yield query[is_match], values[node[is_match]]
        n_skipped = np.bitwise_count(edge_masks[node] & lower_masks[distance]).astype(
            np.int64
        )
        n_followed = (
            np.bitwise_count(edge_masks[node] & upper_masks[distance]) - n_skipped
        )
        if total := n_followed.sum():
            start = first_child[node] + n_skipped - (np.cumsum(n_followed) - n_followed)
            pending.append(
                (
                    np.repeat(query, n_followed),
                    children[np.repeat(start, n_followed) + np.arange(total)],
                )
            )


def _edge_masks_up_to(offset: int) -> np.ndarray:
    """Return, for each distance d, the bitmask of edges whose key is at most d + offset."""
    return np.array(
        [(1 << min(max(d + offset, 0), BITS)) - 1 for d in range(BITS + 1)], np.uint64
    )
