"""Signature trees over token sets, with dual-tree traversal for a Jaccard similarity join.

Each leaf represents one set as a token bitmap. Each internal node stores the bitwise OR of its
children's bitmaps and their min/max set sizes, which bound the overlap between sets in any two
subtrees. Node pairs that cannot meet the similarity threshold are pruned with their descendants.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from bandledger.llm.arrays import segment_sums

FAN_OUT = 4
# Bit collisions occur only if the vocabulary size exceeds this multiple of the mean set size.
BITS_PER_TOKEN = 16
# Number of 64-bit bitmap words compared per traversal batch.
STEP_WORDS = 1 << 14


@dataclass(frozen=True)
class Level:
    """Bitmaps and set size statistics for the nodes at one tree level."""

    bitmaps: np.ndarray
    least_size: np.ndarray
    most_size: np.ndarray
    # Maxima over the sets in each subtree: the number of tokens shared with other sets, and
    # the number of those tokens the bitmap fails to count because of bit collisions.
    most_shared: np.ndarray
    most_hidden: np.ndarray

    def __len__(self) -> int:
        return len(self.bitmaps)

    def take(self, indices: np.ndarray) -> "Level":
        """Return the nodes at the given indices."""
        return Level(*(values[indices] for values in vars(self).values()))

    def parents(self) -> "Level":
        """Build the parent level by aggregating groups of up to ``FAN_OUT`` nodes."""
        reducers = (np.bitwise_or, np.minimum, np.maximum, np.maximum, np.maximum)
        offsets = np.arange(0, len(self), FAN_OUT)
        return Level(
            *(op.reduceat(v, offsets) for op, v in zip(reducers, vars(self).values()))
        )


class Tree:
    """A signature tree over the sets indexed by ``members``. ``levels[0]`` holds the leaves."""

    def __init__(self, leaves: Level, members: np.ndarray, height: int):
        self.members = members
        self.levels = [leaves.take(members)]
        for _ in range(height):
            self.levels.append(self.levels[-1].parents())

    def common_labels(self, labels: np.ndarray, height: int) -> np.ndarray:
        """Return the label shared by all sets under each node at ``height``, or -1 if mixed."""
        leaf_labels = labels[self.members]
        offsets = np.arange(0, len(self.members), FAN_OUT**height)
        min_labels = np.minimum.reduceat(leaf_labels, offsets)
        return np.where(
            min_labels == np.maximum.reduceat(leaf_labels, offsets), min_labels, -1
        )


class SignatureJoin:
    """Find pairs of sets with a Jaccard similarity of at least ``percent / 100``.

    Set ``i`` has ``sizes[i]`` tokens. ``tokens[bounds[i]:bounds[i + 1]]`` must be a non-empty
    subset of them that includes every token that may also appear in another set.
    """

    def __init__(
        self, tokens: np.ndarray, bounds: np.ndarray, sizes: np.ndarray, percent: int
    ):
        self.sizes = sizes
        self.percent = percent
        self.bounds = bounds
        _, self.codes, token_counts = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        is_shared = (token_counts > 1)[self.codes]
        vocab_size = int((token_counts > 1).sum())
        self.words = (
            min(vocab_size, BITS_PER_TOKEN * len(tokens) // len(sizes)) // 64 + 1
        )
        self.exact = vocab_size <= 64 * self.words

        bit_indices = ((np.cumsum(token_counts > 1) - 1) % (64 * self.words))[
            self.codes[is_shared]
        ]
        set_ids = np.repeat(np.arange(len(sizes)), np.diff(bounds))[is_shared]
        bitmaps = np.zeros((len(sizes), self.words), np.uint64)
        masks = np.uint64(1) << (bit_indices & 63).astype(np.uint64)
        np.bitwise_or.at(
            bitmaps.reshape(-1), set_ids * self.words + (bit_indices >> 6), masks
        )
        n_shared = segment_sums(is_shared, bounds)
        self.leaves = Level(
            bitmaps, sizes, sizes, n_shared, n_shared - _popcount(bitmaps)
        )
        # Similar sets usually share their minimum token, so sorting by it keeps them close together.
        self.order = np.lexsort(
            (n_shared, sizes, np.minimum.reduceat(tokens, bounds[:-1]))
        )

    def links(
        self, on_left: np.ndarray | None = None, labels: np.ndarray | None = None
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (left set index, right set index, overlap) for each matching pair.

        Join the sets selected by the ``on_left`` mask against the rest, or self-join all sets if
        no mask is given.

        If ``labels`` provides existing cluster IDs, yield only pairs that merge two clusters.
        Subtree pairs within one cluster are skipped to avoid pairwise comparison of large groups
        of near-duplicates.
        """
        labels = None if labels is None else labels.copy()
        for left_ids, right_ids, overlaps in self._leaf_pairs(on_left, labels):
            for a, b, overlap in zip(
                left_ids.tolist(), right_ids.tolist(), overlaps.tolist()
            ):
                if labels is not None and labels[a] == labels[b]:
                    continue
                if not self.exact:
                    overlap = len(
                        np.intersect1d(self._set(a), self._set(b), assume_unique=True)
                    )
                if 100 * overlap >= self.percent * (
                    self.sizes[a] + self.sizes[b] - overlap
                ):
                    yield a, b, overlap
                    if labels is not None:
                        labels[labels == labels[b]] = labels[a]

    def _set(self, number: int) -> np.ndarray:
        return self.codes[self.bounds[number] : self.bounds[number + 1]]

    def _leaf_pairs(
        self, on_left: np.ndarray | None, labels: np.ndarray | None
    ) -> Iterator[tuple]:
        """Yield candidate leaf pairs using a batched, depth-first dual-tree traversal."""
        sides = [self.order]
        if on_left is not None:
            sides = [self.order[on_left[self.order]], self.order[~on_left[self.order]]]
        if not all(map(len, sides)):
            return
        root_height = 1
        while FAN_OUT**root_height < max(map(len, sides)):
            root_height += 1
        trees = [Tree(self.leaves, members, root_height) for members in sides]
        left, right = trees[0], trees[-1]
        batch_size = max(STEP_WORDS // self.words, 1)

        stack = [(root_height, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while stack:
            height, a, b = stack.pop()
            if labels is not None:
                a_labels = left.common_labels(labels, height)[a]
                can_merge = (a_labels < 0) | (
                    a_labels != right.common_labels(labels, height)[b]
                )
                a, b = a[can_merge], b[can_merge]
            overlap, keep = self._reach(
                left.levels[height].take(a), right.levels[height].take(b)
            )
            a, b = a[keep], b[keep]
            if height == 0:
                yield left.members[a], right.members[b], overlap[keep]
                continue
            a, b = _expand_child_pairs(
                a, b, len(left.levels[height - 1]), len(right.levels[height - 1])
            )
            if left is right:
                upper_triangle = a < b if height == 1 else a <= b
                a, b = a[upper_triangle], b[upper_triangle]
            offsets = reversed(range(0, len(a), batch_size))
            stack += [
                (height - 1, a[i : i + batch_size], b[i : i + batch_size])
                for i in offsets
            ]

    def _reach(self, a: Level, b: Level) -> tuple[np.ndarray, np.ndarray]:
        """Return overlap upper bounds and a mask of node pairs that may meet the threshold."""
        overlap = _popcount(a.bitmaps & b.bitmaps) + np.minimum(
            a.most_hidden, b.most_hidden
        )
        overlap = np.minimum(overlap, np.minimum(a.most_shared, b.most_shared))
        larger_min_size = np.maximum(a.least_size, b.least_size)
        size_mask = (
            100 * np.minimum(a.most_size, b.most_size) >= self.percent * larger_min_size
        )
        min_union = np.maximum(a.least_size + b.least_size - overlap, larger_min_size)
        return overlap, size_mask & (100 * overlap >= self.percent * min_union)


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)


def _expand_child_pairs(
    a: np.ndarray, b: np.ndarray, a_count: int, b_count: int
) -> tuple:
    a_offsets, b_offsets = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    a = (a[:, None] * FAN_OUT + a_offsets).ravel()
    b = (b[:, None] * FAN_OUT + b_offsets).ravel()
    in_bounds = (a < a_count) & (b < b_count)
    return a[in_bounds], b[in_bounds]
