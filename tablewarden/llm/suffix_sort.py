"""Deep-shallow sorting of suffix buckets within a single task.

Suffixes are partitioned by their leading bytes, then sorted to a shallow depth with multikey quicksort.
Groups that are still tied share long prefixes, and each is sorted with a blind trie, which inspects
only the bits where its suffixes branch (Manzini and Ferragina, "Engineering a lightweight suffix array
construction algorithm", 2004). Both steps are vectorized across all groups with NumPy.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tablewarden.llm.batches import uint64_sort_keys, concat_ranges, start_offsets

LEADING_BYTES = 4
SHALLOW_DEPTH = 32


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    bucket_sizes: np.ndarray,
    depth: int,
    shallow_depth: int = SHALLOW_DEPTH,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` at ``starts`` by their first ``depth`` bytes, within each contiguous bucket.

    Every suffix must be at least ``depth`` bytes long. Returns the suffix array, as indices into ``starts``,
    and a boolean mask of the entries whose first ``depth`` bytes equal those of the previous entry.
    """
    order, tie_starts, tie_sizes = _multikey_quicksort(
        data, starts, bucket_sizes, min(depth, shallow_depth)
    )
    matches_previous = np.zeros(len(order), bool)
    if len(tie_sizes):
        positions = concat_ranges(tie_starts, tie_sizes)
        ranks = _BlindTries(
            data, starts[order[positions]], tie_sizes, depth
        ).leaf_ranks()
        leaf_order = np.argsort(ranks, kind="stable")
        order[positions] = order[positions][leaf_order]
        matches_previous[positions[1:]] = np.diff(ranks[leaf_order]) == 0
    return order, matches_previous


def _multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort order by the first ``depth`` bytes, and the offset and size of each tied group.

    Each pass does a three-way partition of every unsorted group around a pivot's next eight bytes.
    Only the equal partition advances to the following bytes.
    """
    words = uint64_sort_keys(data)
    rng = np.random.default_rng(0)
    prefix_length = min(depth, LEADING_BYTES)
    order, ties = np.empty(len(starts), np.int64), []
    indices, sizes = _split_groups(
        sizes, (words[starts] >> np.uint64(64 - 8 * prefix_length)).view(np.int64)
    )
    output_offsets = start_offsets(sizes)
    bytes_compared = np.full(len(sizes), prefix_length)
    while True:
        done = (sizes <= 1) | (bytes_compared >= depth)
        suffix_done = np.repeat(done, sizes)
        tied = done & (sizes > 1)
        order[concat_ranges(output_offsets[done], sizes[done])] = indices[suffix_done]
        ties.append([output_offsets[tied], sizes[tied]])
        indices, output_offsets, sizes, bytes_compared = (
            indices[~suffix_done],
            output_offsets[~done],
            sizes[~done],
            bytes_compared[~done],
        )
        if not len(indices):
            return order, *np.concatenate(ties, axis=1)

        group_starts, excess_bits = start_offsets(sizes), (
            8 * np.maximum(bytes_compared + 8 - depth, 0)
        ).astype(np.uint64)
        keys = words[starts[indices] + np.repeat(bytes_compared, sizes)] >> np.repeat(
            excess_bits, sizes
        )
        pivots = np.repeat(
            keys[group_starts + (rng.random(len(sizes)) * sizes).astype(np.int64)],
            sizes,
        )
        partition_masks = [keys < pivots, keys == pivots, keys > pivots]
        num_less, num_equal, num_greater = (
            np.add.reduceat(mask, group_starts, dtype=np.int64)
            for mask in partition_masks
        )
        indices = np.concatenate([indices[mask] for mask in partition_masks])
        output_offsets = np.concatenate(
            [
                output_offsets,
                output_offsets + num_less,
                output_offsets + num_less + num_equal,
            ]
        )
        sizes = np.concatenate([num_less, num_equal, num_greater])
        bytes_compared = np.concatenate(
            [bytes_compared, bytes_compared + 8, bytes_compared]
        )


def _split_groups(
    sizes: np.ndarray, leading_bytes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split contiguous groups by ``leading_bytes``, returning the sorted indices and the subgroup sizes."""
    sort_keys = (
        np.repeat(np.arange(len(sizes)), sizes) << 8 * LEADING_BYTES | leading_bytes
    )
    indices = np.argsort(sort_keys)
    return indices, np.diff(
        np.flatnonzero(np.diff(sort_keys[indices], prepend=-1, append=-1))
    )


class _BlindTries:
    """One binary Patricia trie per group of suffixes. Each node stores only the index of its branching bit.

    ``links`` has one slot for each group's root, followed by two per node. A slot holds a node index or,
    for a leaf, the bitwise complement of a suffix index. Suffixes that match to full depth share a leaf.
    """

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, group_sizes: np.ndarray, depth: int
    ):
        self.data = data
        self.starts = starts
        self.depth = depth
        self.groups, self.nodes = len(group_sizes), 0
        self.group_of = np.repeat(np.arange(self.groups), group_sizes)
        self.leaf_of = np.arange(len(starts))
        self.branch_bits = np.zeros(len(starts), np.int64)
        self.links = np.zeros(self.groups + 2 * len(starts), np.int64)
        self.links[: self.groups] = ~start_offsets(group_sizes)
        pending = np.delete(self.leaf_of, start_offsets(group_sizes))
        while len(pending):
            pending = self._insert(pending)

    def leaf_ranks(self) -> np.ndarray:
        """Return the rank of each suffix's leaf in a left-to-right traversal of all tries."""
        frontier = self.links[: self.groups]
        while (is_internal := frontier >= 0).any():
            children = self.links[self.groups :].reshape(-1, 2)[frontier[is_internal]]
            frontier = np.repeat(frontier, 1 + is_internal)
            frontier[frontier >= 0] = children.ravel()
        ranks = np.empty(len(self.starts), np.int64)
        ranks[~frontier] = np.arange(len(frontier))
        return ranks[self.leaf_of]

    def _insert(self, suffixes: np.ndarray) -> np.ndarray:
        """Compare each suffix with the leaf it reaches and add a branch at the first differing bit.

        Only one node can be inserted per edge in each pass. Returns the suffixes to retry.
        """
        leaves = ~self.links[
            self._descend(suffixes, np.full(len(suffixes), 8 * self.depth))
        ]
        prefixes = sliding_window_view(self.data, self.depth)
        differences = prefixes[self.starts[suffixes]] ^ prefixes[self.starts[leaves]]
        mismatch_offsets = (differences != 0).argmax(axis=1)
        mismatch = differences[np.arange(len(suffixes)), mismatch_offsets]
        self.leaf_of[suffixes[mismatch == 0]] = leaves[mismatch == 0]

        first_diff_bits = (
            8 * mismatch_offsets + 8 - np.frexp(mismatch.astype(np.float32))[1]
        )
        suffixes = suffixes[mismatch != 0]
        first_diff_bits = first_diff_bits[mismatch != 0]
        slots, selected = np.unique(
            self._descend(suffixes, first_diff_bits), return_index=True
        )
        nodes = self.nodes + np.arange(len(slots))
        side = self._bit(suffixes[selected], first_diff_bits[selected])
        self.branch_bits[nodes] = first_diff_bits[selected]
        self.links[self.groups + 2 * nodes + side] = ~suffixes[selected]
        self.links[self.groups + 2 * nodes + 1 - side] = self.links[slots]
        self.links[slots] = nodes
        self.nodes += len(nodes)
        return np.delete(suffixes, selected)

    def _descend(self, suffixes: np.ndarray, bit_limits: np.ndarray) -> np.ndarray:
        """Return the slot each suffix reaches by following the nodes that branch before its bit limit."""
        slots = self.group_of[suffixes]
        active = np.arange(len(suffixes))
        while len(active):
            nodes = self.links[slots[active]]
            bits = self.branch_bits[nodes]
            can_descend = (nodes >= 0) & (bits < bit_limits[active])
            active = active[can_descend]
            slots[active] = (
                self.groups
                + 2 * nodes[can_descend]
                + self._bit(suffixes[active], bits[can_descend])
            )
        return slots

    def _bit(self, suffixes: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return self.data[self.starts[suffixes] + (bits >> 3)] >> (7 - (bits & 7)) & 1
