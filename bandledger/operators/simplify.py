"""Topology-preserving outline simplification using the Douglas-Peucker algorithm (1973).

Outlines are distributed across Spark tasks and simplified independently. If a shortcut (a segment
replacing a chain of vertices) would cross another segment or pass over a ring, dropped vertices are
restored one at a time, so a repair adds only the vertices it needs. A packed spatial index finds
the segments near each shortcut, and after a repair only shortcuts near a change are rechecked.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bandledger.operators.box_tree import (
    BoxTree,
    merge_bounding_boxes,
    compute_segment_boxes,
)
from bandledger.operators.joins import repartition_across_cores

# Beyond this depth, splits are restricted to the middle half of a range. Otherwise a regular
# zigzag would shrink by only one vertex per split.
FREE_DEPTH = 48

# Executor-side arrays: a ring is a closed (n, 2) vertex array; a mask marks the retained vertices.
Ring = np.ndarray
Mask = np.ndarray


def simplify_outlines(regions: DataFrame, key: str, tolerance: float) -> DataFrame:
    """Add a ``thinned`` column holding the simplified ``polygons``, with all rings preserved.

    Every original vertex lies within ``tolerance`` of its simplified ring. Rings within a row stay
    disjoint and keep their nesting; topology is not preserved across rows.
    """

    def simplify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outlines = batch["polygons"]
            simplified = [
                _simplify_outline(_to_ring_arrays(polygons), tolerance)
                for polygons in outlines
            ]
            yield batch.append_column("thinned", pa.array(simplified, outlines.type))

    schema = regions.withColumn("thinned", regions["polygons"]).schema
    return repartition_across_cores(regions, key).mapInArrow(simplify_batches, schema)


def _to_ring_arrays(polygons: pa.ListScalar) -> list[list[Ring]]:
    return [
        [
            ring.values.flatten().to_numpy().reshape(len(ring), -1)
            for ring in polygon.values
        ]
        for polygon in polygons.values
    ]


def _simplify_outline(polygons: list[list[Ring]], tolerance: float) -> list:
    if not (rings := [ring for polygon in polygons for ring in polygon]):
        return polygons
    ring_ends = np.cumsum([len(ring) for ring in rings])
    vertices = np.concatenate(rings)
    mask = np.concatenate([_simplify_ring(ring, tolerance) for ring in rings])
    checked_mask = np.zeros_like(mask)
    while shortcuts := list(
        _find_unsafe_shortcuts(vertices, ring_ends, mask, mask & ~checked_mask)
    ):
        checked_mask = mask.copy()
        for first, last in shortcuts:
            _retain_vertices(
                vertices,
                mask,
                [first, _farthest(vertices, first, last)[0], last],
                tolerance,
            )
    simplified = (
        ring[ring_mask].tolist()
        for ring, ring_mask in zip(rings, np.split(mask, ring_ends))
    )
    return [[next(simplified) for _ in polygon] for polygon in polygons]


def _simplify_ring(ring: Ring, tolerance: float) -> Mask:
    mask = np.zeros(len(ring), dtype=bool)
    end = len(ring) - 1
    farthest, _ = _farthest(ring, 0, end)
    _retain_vertices(ring, mask, [0, farthest, end], tolerance)
    if mask.sum() < 4:
        # Keep a triangle so that a ring narrower than the tolerance does not collapse.
        apex = np.abs(_orientation(ring[0], ring[farthest], ring)).argmax()
        _retain_vertices(ring, mask, sorted([0, farthest, apex, end]), tolerance)
    return mask


def _retain_vertices(
    ring: Ring, mask: Mask, indices: list[int], tolerance: float
) -> None:
    """Set ``mask`` in place for ``indices`` and any vertices between them the tolerance needs."""
    mask[indices] = True
    stack = [(first, last, 0) for first, last in zip(indices, indices[1:])]
    while stack:
        first, last, depth = stack.pop()
        if last - first > 1:
            margin = (last - first) // 4 if depth > FREE_DEPTH else 0
            split_index, distance = _farthest(ring, first, last, margin)
            if distance > tolerance:
                mask[split_index] = True
                stack += [
                    (first, split_index, depth + 1),
                    (split_index, last, depth + 1),
                ]


def _farthest(ring: Ring, first: int, last: int, margin: int = 0) -> tuple[int, float]:
    """Return the index of the vertex farthest from the chord, and the maximum distance.

    The index excludes ``margin`` vertices at each end; the distance covers all interior vertices.
    """
    chord = ring[last] - ring[first]
    offsets = ring[first + 1 : last] - ring[first]
    projections = np.clip(offsets @ chord / ((chord @ chord) or 1.0), 0, 1)
    distances = np.hypot(*(offsets - projections[:, None] * chord).T)
    candidate_distances = distances[margin : len(distances) - margin]
    return first + 1 + margin + candidate_distances.argmax(), distances.max()


def _find_unsafe_shortcuts(
    vertices: np.ndarray, ring_ends: np.ndarray, mask: Mask, unchecked: Mask
) -> Iterator[tuple[int, int]]:
    """Yield shortcuts near ``unchecked`` vertices that cross a segment or pass over a kept vertex.

    ``vertices`` holds the concatenated rings. Each shortcut is a ``(first, last)`` pair of indices
    into that array.
    """
    retained = np.flatnonzero(mask)
    chain_boxes = merge_bounding_boxes(
        compute_segment_boxes(vertices[:-1], vertices[1:]), retained[:-1]
    )
    within_ring = ~np.isin(retained[1:], ring_ends)
    first_idx = retained[:-1][within_ring]
    last_idx = retained[1:][within_ring]
    chain_boxes = chain_boxes[within_ring]
    starts = vertices[first_idx]
    ends = vertices[last_idx]
    changed = unchecked[first_idx] | unchecked[last_idx]

    shortcuts = np.flatnonzero(last_idx - first_idx > 1)
    overlaps = BoxTree(compute_segment_boxes(starts, ends)).overlapping(
        chain_boxes[shortcuts]
    )
    for first, last, candidates in zip(
        first_idx[shortcuts], last_idx[shortcuts], overlaps
    ):
        if changed[candidates].any() and _conflicts(
            vertices[first : last + 1], starts[candidates], ends[candidates]
        ):
            yield first, last


def _conflicts(detour: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bool:
    """Check if replacing a vertex chain with its chord changes its topology with the segments."""
    a, b = detour[0], detour[-1]
    straddling = _orientation(a, b, starts) * _orientation(a, b, ends) < 0
    if (
        straddling & (_orientation(starts, ends, a) * _orientation(starts, ends, b) < 0)
    ).any():
        return True
    near_chord = (
        np.abs(_orientation(a, b, starts)) <= np.abs(_orientation(a, b, detour)).max()
    )
    candidates = starts[
        near_chord & (starts != a).any(axis=1) & (starts != b).any(axis=1)
    ]
    if not len(candidates):
        return False
    on_chord = (_orientation(a, b, candidates) == 0) & (
        ((candidates - a) * (candidates - b)).sum(axis=1) <= 0
    )
    # Even-odd test against the area enclosed by the vertex chain and its chord.
    edge_starts = detour
    edge_ends = np.roll(detour, -1, axis=0)
    points = candidates[:, None]
    ends_above = edge_ends[:, 1] > points[..., 1]
    crossings = (ends_above != (edge_starts[:, 1] > points[..., 1])) & (
        ends_above == (_orientation(edge_starts, edge_ends, points) > 0)
    )
    return bool((on_chord | (crossings.sum(axis=1) % 2 == 1)).any())


def _orientation(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Return the cross product: positive if c is left of the line from a to b, zero if on it."""
    ab, ac = b - a, c - a
    return ab[..., 0] * ac[..., 1] - ab[..., 1] * ac[..., 0]
