"""A packed R-tree in NumPy for batched bounding-box intersection queries within a task.

The tree is bulk-loaded bottom-up in sort-tile order (Leutenegger et al., ICDE 1997). Traversal is
vectorised over a batch of queries, pruning branches whose box does not intersect the query.
"""

from collections.abc import Iterator

import numpy as np

NODE_CAPACITY = 8
# Number of queries per vectorised traversal.
QUERY_BATCH_SIZE = 1024


class BoxTree:
    """A spatial index of bounding boxes, given as rows of (west, south, east, north)."""

    def __init__(self, boxes: np.ndarray):
        x, y = (boxes[:, :2] + boxes[:, 2:]).T
        boxes_per_strip = NODE_CAPACITY * int(np.sqrt(len(boxes) / NODE_CAPACITY) + 1)
        self._order = np.lexsort((y, np.argsort(np.argsort(x)) // boxes_per_strip))
        self._levels = [boxes[self._order]]
        while len(top_level := self._levels[0]) > NODE_CAPACITY:
            self._levels.insert(
                0,
                merge_bounding_boxes(
                    top_level, np.arange(0, len(top_level), NODE_CAPACITY)
                ),
            )

    def overlapping(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the indices of the boxes that overlap or touch each query box, in query order."""
        for start in range(0, len(queries), QUERY_BATCH_SIZE):
            batch = queries[start : start + QUERY_BATCH_SIZE]
            query_ids = np.arange(len(batch))
            node_ids = np.zeros(len(batch), np.int64)
            for boxes in self._levels:
                query_ids = np.repeat(query_ids, NODE_CAPACITY)
                node_ids = (
                    node_ids[:, None] * NODE_CAPACITY + np.arange(NODE_CAPACITY)
                ).ravel()
                node_boxes = boxes.take(node_ids, axis=0, mode="clip")
                query_boxes = batch[query_ids]
                axis_overlaps = (node_boxes[:, :2] <= query_boxes[:, 2:]) & (
                    node_boxes[:, 2:] >= query_boxes[:, :2]
                )
                hits = axis_overlaps.all(axis=1) & (node_ids < len(boxes))
                query_ids = query_ids[hits]
                node_ids = node_ids[hits]
            split_indices = np.searchsorted(query_ids, np.arange(1, len(batch)))
            yield from np.split(self._order[node_ids], split_indices)


def merge_bounding_boxes(boxes: np.ndarray, start_indices: np.ndarray) -> np.ndarray:
    """Return the bounding box of each contiguous group of boxes, split at ``start_indices``."""
    min_corners = boxes[:, :2]
    max_corners = boxes[:, 2:]
    return np.hstack(
        [
            np.minimum.reduceat(min_corners, start_indices),
            np.maximum.reduceat(max_corners, start_indices),
        ]
    )


def compute_segment_boxes(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the bounding box of each segment."""
    return np.hstack([np.minimum(starts, ends), np.maximum(starts, ends)])
