"""Brute-force reference implementations for testing the graph and geometry operators."""

from collections import defaultdict
from fractions import Fraction

import numpy as np


def find_connected_components(nodes, edges) -> set[frozenset]:
    """Find connected components using breadth-first search."""
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    components, unvisited = set(), set(nodes)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbor for node in frontier for neighbor in adjacency[node]
            } - component
        components.add(frozenset(component))
        unvisited -= component
    return components


def group_by_label(pairs) -> set[frozenset]:
    """Group ``(member, label)`` pairs into sets of members that share a label."""
    members_by_label = defaultdict(set)
    for member, label in pairs:
        members_by_label[label].add(member)
    return set(map(frozenset, members_by_label.values()))


def find_pairs_within_radius(points: dict, squared_radius: float) -> list[tuple]:
    """Return all pairs of keys whose ``(x, y)`` points are within the radius of each other."""
    keys = list(points)
    xy = np.array(list(points.values()))
    squared_distances = ((xy[:, None] - xy[None]) ** 2).sum(axis=2)
    return [
        (keys[a], keys[b])
        for a, b in zip(*np.nonzero(squared_distances <= squared_radius))
    ]


def classify_point_in_ring(ring, x: float, y: float) -> str:
    """Classify a point as ``inside``, ``outside`` or ``edge`` using exact arithmetic."""
    inside = False
    for a, b in zip(ring, ring[1:]):
        if not min(a[1], b[1]) <= y <= max(a[1], b[1]):
            continue
        x1, y1, x2, y2, px, py = map(Fraction, (*a, *b, x, y))
        if (x2 - x1) * (py - y1) == (y2 - y1) * (px - x1) and min(x1, x2) <= px <= max(
            x1, x2
        ):
            return "edge"
        if (y1 > py) != (y2 > py) and px < x1 + (py - y1) * (x2 - x1) / (y2 - y1):
            inside = not inside
    return "inside" if inside else "outside"


def strictly_contains(polygons, x: float, y: float) -> bool:
    """Return whether a point is inside a polygon's shell and outside all of its holes."""
    return any(
        classify_point_in_ring(shell, x, y) == "inside"
        and all(classify_point_in_ring(h, x, y) == "outside" for h in holes)
        for shell, *holes in polygons
    )


def distances_to_line(points, line) -> np.ndarray:
    """Return each point's distance to a polyline."""
    points = np.array(points)[:, None]
    line = np.array(line)
    starts = line[:-1]
    directions = np.diff(line, axis=0)
    squared_lengths = np.maximum((directions**2).sum(axis=1), 1e-300)
    projections = np.clip(
        ((points - starts) * directions).sum(axis=2) / squared_lengths, 0, 1
    )
    return np.linalg.norm(
        points - starts - projections[..., None] * directions, axis=2
    ).min(axis=1)


def simplify_douglas_peucker(line, tolerance: float) -> list:
    """Simplify a polyline with Douglas-Peucker, without preserving topology."""
    distances = distances_to_line(line, [line[0], line[-1]])
    if distances.max() <= tolerance:
        return [line[0], line[-1]]
    split_index = distances.argmax()
    return simplify_douglas_peucker(line[: split_index + 1], tolerance)[
        :-1
    ] + simplify_douglas_peucker(line[split_index:], tolerance)


def count_crossings(rings) -> int:
    """Count the ordered pairs of segments that cross in their interiors."""
    a = np.concatenate([np.array(ring)[:-1] for ring in rings])
    b = np.concatenate([np.array(ring)[1:] for ring in rings])

    def compute_orientations(points):
        direction = (b - a)[:, None]
        offset = points[None] - a[:, None]
        return np.sign(
            direction[..., 0] * offset[..., 1] - direction[..., 1] * offset[..., 0]
        )

    straddles = compute_orientations(a) * compute_orientations(b) < 0
    return int((straddles & straddles.T).sum())
