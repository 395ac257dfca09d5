"""Brute-force reference implementations of the library's algorithms, for small inputs."""

import math
import struct
from collections import defaultdict
from collections.abc import Iterable
from itertools import combinations

import numpy as np


def great_circle_distance_m(
    lat1: float, lon1: float, lat2: float, lon2: float
) -> float:
    """Compute great-circle distance from the chord length, independently of the haversine formula."""

    def to_unit_vector(lat: float, lon: float) -> tuple[float, float, float]:
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6_371_000
        * math.asin(
            min(
                1.0,
                math.dist(to_unit_vector(lat1, lon1), to_unit_vector(lat2, lon2)) / 2,
            )
        )
    )


def group_by_first_column(rows: Iterable[tuple]) -> dict:
    """Group rows by their first column, collecting the remaining columns as tuples."""
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(tuple(rest))
    return groups


def components(edges: Iterable[tuple]) -> dict:
    neighbours = group_by_first_column(
        pair for a, b in edges for pair in ((a, b), (b, a))
    )
    component_ids = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = start
                stack.extend(neighbour for (neighbour,) in neighbours[node])
    return component_ids


def pagerank(links: list[tuple], damping: float) -> dict:
    """Compute the PageRank fixed point by solving a linear system."""
    nodes = sorted({node for source, target, _ in links for node in (source, target)})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in links:
        adjacency[nodes.index(target), nodes.index(source)] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - damping * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                coefficients, np.full(len(nodes), (1 - damping) / len(nodes))
            ).tolist(),
        )
    )


def shortest_paths(links: list[tuple]) -> list[tuple]:
    """Compute all-pairs shortest paths with Floyd-Warshall, comparing paths by (cost, hops)."""
    distances = {(source, target): (cost, 1) for source, target, cost in links}
    nodes = sorted({node for pair in distances for node in pair})
    for via in nodes:
        for source in nodes:
            for target in nodes:
                if (source, via) in distances and (via, target) in distances:
                    candidate = tuple(
                        map(sum, zip(distances[source, via], distances[via, target]))
                    )
                    distances[source, target] = min(
                        distances.get((source, target), candidate), candidate
                    )
    return [
        (*pair, *distance) for pair, distance in distances.items() if pair[0] != pair[1]
    ]


def modularity(links: list[tuple], communities: dict) -> float:
    total_weight = sum(weight for *_, weight in links)
    degrees = defaultdict(int)
    for a, b, weight in links:
        degrees[communities[a]] += weight
        degrees[communities[b]] += weight
    internal_weight = sum(
        weight for a, b, weight in links if communities[a] == communities[b]
    )
    return internal_weight / total_weight - sum(
        (degree / total_weight / 2) ** 2 for degree in degrees.values()
    )


def greedy_modularity(links: list[tuple]) -> float:
    """Return the modularity reached by applying the best community merge until no merge improves it."""
    communities = {node: node for a, b, _ in links for node in (a, b)}
    while True:
        merges = [
            {node: a if label == b else label for node, label in communities.items()}
            for a, b in combinations(sorted(set(communities.values())), 2)
        ]
        best = max(
            [communities, *merges], key=lambda candidate: modularity(links, candidate)
        )
        if best is communities:
            return modularity(links, communities)
        communities = best


def distance_to_segment(point: tuple, start: tuple, end: tuple) -> float:
    (x, y), (x1, y1), (x2, y2) = point, start, end
    length_sq = math.dist(start, end) ** 2
    fraction = (
        max(0.0, min(1.0, ((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1)) / length_sq))
        if length_sq
        else 0.0
    )
    return math.dist(point, (x1 + fraction * (x2 - x1), y1 + fraction * (y2 - y1)))


def douglas_peucker_count(points: list[tuple], tolerance: float) -> int:
    distances = [distance_to_segment(point, points[0], points[-1]) for point in points]
    split = distances.index(max(distances))
    if distances[split] <= tolerance:
        return min(len(points), 2)
    return (
        douglas_peucker_count(points[: split + 1], tolerance)
        + douglas_peucker_count(points[split:], tolerance)
        - 1
    )


def parse_protobuf_fields(data: bytes) -> dict[int, list]:
    """Parse a protobuf message into values keyed by field number. Raise ValueError on malformed input."""
    fields, offset = defaultdict(list), 0

    def read_bytes(size: int) -> bytes:
        nonlocal offset
        offset += size
        if offset > len(data):
            raise ValueError("cut off")
        return data[offset - size : offset]

    def read_varint() -> int:
        (byte,) = read_bytes(1)
        return byte if byte < 128 else byte - 128 + (read_varint() << 7)

    readers = {
        0: read_varint,
        1: lambda: read_bytes(8),
        2: lambda: read_bytes(read_varint()),
        5: lambda: struct.unpack("<f", read_bytes(4))[0],
    }
    while offset < len(data):
        field_number, wire_type = divmod(read_varint(), 8)
        if not field_number or wire_type not in readers:
            raise ValueError("not a field")
        fields[field_number].append(readers[wire_type]())
    return fields
