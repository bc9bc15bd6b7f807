"""Minimum-cost flow in a sparse network with few distinct costs."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Hashable, Iterator
from dataclasses import dataclass


@dataclass(slots=True, eq=False)
class _Arc:
    head: Hashable
    room: int
    cost: int
    flow: int = 0
    reverse: _Arc | None = None


class FlowNetwork:
    """A directed graph with integer capacities and non-negative unit costs."""

    def __init__(self) -> None:
        self._arcs: dict[Hashable, list[_Arc]] = defaultdict(list)

    def connect(
        self, tail: Hashable, head: Hashable, capacity: int, cost: int = 0
    ) -> None:
        arc = _Arc(head, capacity, cost)
        arc.reverse = _Arc(tail, 0, -cost, reverse=arc)
        self._arcs[tail].append(arc)
        self._arcs[head].append(arc.reverse)

    def cheapest_flow(
        self, source: Hashable, sink: Hashable
    ) -> list[tuple[list[Hashable], int]]:
        """Return the minimum-cost maximum flow as ``(path, amount)`` pairs. Paths exclude the source and sink.

        Each phase saturates all remaining shortest augmenting paths, so the number of phases depends on the number
        of distinct path costs rather than the network size. This mutates the network, which cannot be reused.
        """
        while sink in (distances := self._distances(source)):
            admissible_arcs = {
                node: [
                    arc
                    for arc in self._arcs[node]
                    if distances.get(arc.head) == (cost + arc.cost, hops + 1)
                ]
                for node, (cost, hops) in distances.items()
            }
            for path, amount in _decompose_paths(admissible_arcs, source, sink, "room"):
                for arc in path:
                    arc.flow += amount
                    arc.reverse.flow -= amount
                    arc.reverse.room += amount
        return [
            ([arc.head for arc in path[:-1]], amount)
            for path, amount in _decompose_paths(self._arcs, source, sink, "flow")
        ]

    def _distances(self, source: Hashable) -> dict[Hashable, tuple[int, int]]:
        """Return the minimum ``(cost, hops)``, compared by cost first, to each reachable node in the residual graph."""
        distances = {source: (0, 0)}
        queue = deque([(source, 0, 0)])
        while queue:
            node, cost, hops = queue.popleft()
            if distances[node] < (cost, hops):
                continue
            for arc in self._arcs[node]:
                new_distance = (cost + arc.cost, hops + 1)
                if arc.room and (
                    arc.head not in distances or new_distance < distances[arc.head]
                ):
                    distances[arc.head] = new_distance
                    queue.append((arc.head, *new_distance))
        return distances


def _decompose_paths(
    arcs: dict[Hashable, list[_Arc]],
    source: Hashable,
    sink: Hashable,
    capacity_attr: str,
) -> Iterator[tuple[list[_Arc], int]]:
    """Yield source-to-sink paths with their bottlenecks until no path has capacity left.

    Each bottleneck is subtracted from ``capacity_attr`` on the path's arcs. The graph must be acyclic.
    """
    path: list[_Arc] = []
    while arcs[source]:
        node = path[-1].head if path else source
        if node == sink:
            bottleneck = min(getattr(arc, capacity_attr) for arc in path)
            for arc in path:
                setattr(arc, capacity_attr, getattr(arc, capacity_attr) - bottleneck)
            yield path, bottleneck
            path = []
        elif not arcs[node]:
            arcs[path.pop().reverse.head].pop()
        elif getattr(arcs[node][-1], capacity_attr) > 0:
            path.append(arcs[node][-1])
        else:
            arcs[node].pop()
