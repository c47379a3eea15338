"""Deep-shallow suffix sorting within a single task.

Multikey quicksort is fast when suffixes differ early, but slow on long common prefixes. It
therefore stops at a shallow depth, and each group that is still tied goes into a blind trie, which
reads a suffix in full only once (Manzini and Ferragina, "Engineering a lightweight suffix array
construction algorithm", 2004). Every step is vectorized across all groups.

For near-duplicates, trie depth grows linearly with group size, and suffixes are inserted one at a
time. As in the paper, only small groups use a trie; large groups are sorted by comparing whole
suffixes.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from eventmart.llm.arrays import parent_indices, ranges, sliding_uint64_view

_WORD = 8
_SHALLOW_DEPTH = 24
_MAX_TRIE_LEAVES = 16


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by bucket, then by their first `depth` bytes. `depth` must be at least 8.

    Returns the suffix array and a mask of the entries that tie with the previous entry.
    """
    bucket_order = np.argsort(buckets, kind="stable")
    suffixes = starts[bucket_order]
    buckets = buckets[bucket_order]
    offsets = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
    sizes = np.diff(offsets, append=len(suffixes))
    shallow_depth = min(_SHALLOW_DEPTH, depth - depth % _WORD)
    offsets, sizes = _multikey_quicksort(
        sliding_uint64_view(data), suffixes, offsets, sizes, shallow_depth
    )

    rank = np.arange(len(suffixes))
    is_large = sizes > _MAX_TRIE_LEAVES
    prefixes = sliding_window_view(data, depth)
    for start, end in zip(
        offsets[is_large].tolist(), (offsets + sizes)[is_large].tolist()
    ):
        rank[start:end] = start + _ranks_by_comparison(prefixes[suffixes[start:end]])
    offsets = offsets[~is_large]
    sizes = sizes[~is_large]
    rank[ranges(offsets, sizes)] = _BlindTries(data, suffixes, depth).ranks(
        offsets, sizes
    )
    order = np.argsort(rank, kind="stable")
    return suffixes[order], np.diff(rank[order], prepend=-1) == 0


def _multikey_quicksort(
    words: np.ndarray,
    suffixes: np.ndarray,
    offsets: np.ndarray,
    sizes: np.ndarray,
    max_depth: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort ranges of `suffixes` in place up to `max_depth` bytes; return the ranges still tied."""
    depth, tied_ranges = np.zeros_like(offsets), []
    while True:
        at_limit = (sizes > 1) & (depth >= max_depth)
        needs_sort = (sizes > 1) & (depth < max_depth)
        tied_ranges.append(np.stack([offsets[at_limit], sizes[at_limit]]))
        offsets = offsets[needs_sort]
        sizes = sizes[needs_sort]
        depth = depth[needs_sort]
        if not len(offsets):
            return tuple(np.hstack(tied_ranges))
        indices = ranges(offsets, sizes)
        group_idx = parent_indices(sizes)
        active_suffixes = suffixes[indices]
        key = words[active_suffixes + depth[group_idx]].astype(np.uint64)
        pivot = words[suffixes[offsets + sizes // 2] + depth].astype(np.uint64)[
            group_idx
        ]
        partition_ids = 3 * group_idx + (key >= pivot) + (key > pivot)
        suffixes[indices] = active_suffixes[np.argsort(partition_ids, kind="stable")]
        partition_sizes = np.bincount(
            partition_ids, minlength=3 * len(offsets)
        ).reshape(-1, 3)
        offsets = (
            offsets[:, None] + np.cumsum(partition_sizes, axis=1) - partition_sizes
        ).ravel()
        sizes = partition_sizes.ravel()
        depth = (depth[:, None] + [0, _WORD, 0]).ravel()


def _ranks_by_comparison(rows: np.ndarray) -> np.ndarray:
    """Rank each row of bytes by the number of lexicographically smaller rows."""
    strings = rows.view(f"V{rows.shape[1]}").ravel()
    return np.searchsorted(strings, strings, sorter=np.argsort(strings, kind="stable"))


class _BlindTries:
    """One binary trie per group. Each node stores only the bit position where its subtrees differ.

    Inserting the suffix at index p creates node p, with links 2p and 2p + 1. A group's first suffix
    creates no node, so its link serves as the root. A link holds a node index, or ~p for a leaf.
    """

    def __init__(self, data: np.ndarray, suffixes: np.ndarray, depth: int) -> None:
        self._data = data
        self._prefixes = sliding_window_view(data, depth)
        self._suffixes = suffixes
        self._bit = np.zeros(len(suffixes), np.int64)
        self._links = np.zeros(2 * len(suffixes), np.int64)

    def ranks(self, offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the rank of every suffix in the given groups. Equal suffixes share a rank."""
        self._links[2 * offsets] = ~offsets
        roots, active_sizes = offsets, sizes
        for step in range(1, sizes.max(initial=0)):
            roots = roots[active_sizes > step]
            active_sizes = active_sizes[active_sizes > step]
            self._insert(roots + step, 2 * roots)
        return self._read_off(ranges(offsets, sizes), np.repeat(offsets, sizes))

    def _insert(self, indices: np.ndarray, roots: np.ndarray) -> None:
        starts = self._suffixes[indices]
        nearest = self._suffixes[~self._links[self._descend(starts, roots)]]
        byte_idx = (self._prefixes[starts] != self._prefixes[nearest]).argmax(axis=1)
        diff_bits = self._data[starts + byte_idx] ^ self._data[nearest + byte_idx]
        new_idx = np.flatnonzero(diff_bits)
        indices = indices[new_idx]
        starts = starts[new_idx]
        bit = (
            8 * byte_idx[new_idx]
            + 8
            - np.frexp(diff_bits[new_idx].astype(np.float32))[1]
        )
        link = self._descend(starts, roots[new_idx], above=bit)
        side = self._side(starts, bit)
        self._bit[indices] = bit
        self._links[2 * indices + side] = ~indices
        self._links[2 * indices + 1 - side] = self._links[link]
        self._links[link] = indices

    def _descend(
        self, starts: np.ndarray, roots: np.ndarray, above: np.ndarray | None = None
    ) -> np.ndarray:
        """Follow each suffix's bits to a leaf, or to the first node whose bit is >= `above`."""
        link, active = roots.copy(), np.arange(len(roots))
        while len(active):
            node = self._links[link[active]]
            can_descend = (
                node >= 0
                if above is None
                else (node >= 0) & (self._bit[node] < above[active])
            )
            active = active[can_descend]
            node = node[can_descend]
            link[active] = 2 * node + self._side(starts[active], self._bit[node])
        return link

    def _read_off(self, indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Rank all suffixes in one traversal, adding the left subtree size at each right branch."""
        rank = offsets.copy()
        left_counts = np.zeros_like(self._bit)
        active = np.arange(len(indices))
        node = self._links[2 * offsets]
        while len(active):
            active, node = active[node >= 0], node[node >= 0]
            side = self._side(self._suffixes[indices[active]], self._bit[node])
            np.add.at(left_counts, node, 1 - side)
            rank[active] += side * left_counts[node]
            node = self._links[2 * node + side]
        return rank

    def _side(self, starts: np.ndarray, bit: np.ndarray) -> np.ndarray:
        return (self._data[starts + (bit >> 3)] >> (~bit & 7)) & 1
