"""Shard rebalancing as a minimum-cost flow problem.

The network has one node per shard and per zone, so its size is independent of the row count.
"""

from collections import defaultdict, deque
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple


class Transfer(NamedTuple):
    """A transfer of ``size`` bytes from shard ``source`` to shard ``target``."""

    source: int
    target: int
    size: int


@dataclass(eq=False)
class _Arc:
    head: Hashable
    room: int
    cost: int
    back: "_Arc" = field(init=False, repr=False)

    @property
    def flow(self) -> int:
        return self.back.room


class _FlowNetwork:
    """A flow network solved by successive shortest paths, saturating all equally short paths in each phase."""

    def __init__(self) -> None:
        self._arcs: dict[Hashable, list[_Arc]] = defaultdict(list)

    def connect(
        self, tail: Hashable, head: Hashable, capacity: int, cost: int = 0
    ) -> _Arc:
        arc = _Arc(head, capacity, cost)
        reverse_arc = _Arc(tail, 0, -cost)
        arc.back, reverse_arc.back = reverse_arc, arc
        self._arcs[tail].append(arc)
        self._arcs[head].append(reverse_arc)
        return arc

    def solve(self, source: Hashable, sink: Hashable) -> None:
        while sink in (distances := self._distances(source)):
            self._fill_shortest_paths(source, sink, distances)

    def _distances(self, source: Hashable) -> dict[Hashable, tuple[int, int]]:
        """Return (cost, hops) of the shortest path to each node. Counting hops excludes zero-cost cycles."""
        distances = {source: (0, 0)}
        queue = deque([source])
        while queue:
            node = queue.popleft()
            cost, hops = distances[node]
            for arc in self._arcs[node]:
                new_distance = (cost + arc.cost, hops + 1)
                if arc.room and (
                    arc.head not in distances or new_distance < distances[arc.head]
                ):
                    distances[arc.head] = new_distance
                    queue.append(arc.head)
        return distances

    def _fill_shortest_paths(
        self, source: Hashable, sink: Hashable, distances: dict
    ) -> None:
        admissible_arcs = {
            node: [
                arc
                for arc in self._arcs[node]
                if distances.get(arc.head) == (cost + arc.cost, hops + 1)
            ]
            for node, (cost, hops) in distances.items()
        }
        path: list[_Arc] = []
        while admissible_arcs[source]:
            node = path[-1].head if path else source
            if node == sink:
                bottleneck = min(arc.room for arc in path)
                for arc in path:
                    arc.room -= bottleneck
                    arc.back.room += bottleneck
                path.clear()
            elif not admissible_arcs[node]:
                admissible_arcs[path.pop().back.head].pop()
            elif admissible_arcs[node][-1].room:
                path.append(admissible_arcs[node][-1])
            else:
                admissible_arcs[node].pop()


def plan_min_cost_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[int],
    zones: Mapping[int, str] | None = None,
) -> list[Transfer]:
    """Plan transfers that leave at most ``capacities[i]`` bytes on shard ``i`` and drain any shards beyond those.

    The plan minimizes total bytes moved first, then bytes moved across ``zones`` (such as racks or regions).
    """
    total_bytes = sum(sizes.values())
    if total_bytes > sum(capacities):
        raise ValueError(
            f"{total_bytes} bytes do not fit into a capacity of {sum(capacities)}"
        )
    zone_by_shard = {
        shard: (zones or {}).get(shard)
        for shard in sorted({*sizes, *range(len(capacities))})
    }
    network = _FlowNetwork()
    outbound_arcs = {}
    inbound_arcs = {}
    for shard, zone in zone_by_shard.items():
        network.connect("old", shard, sizes.get(shard, 0))
        network.connect(
            shard, "new", capacities[shard] if shard < len(capacities) else 0
        )
        outbound_arcs[shard] = network.connect(
            shard, ("zone", zone), total_bytes, cost=1
        )
        inbound_arcs[shard] = network.connect(("zone", zone), shard, total_bytes)
    for zone in dict.fromkeys(zone_by_shard.values()):
        network.connect(("zone", zone), "backbone", total_bytes, cost=1)
        network.connect("backbone", ("zone", zone), total_bytes)
    network.solve("old", "new")

    surplus = {
        shard: outbound_arcs[shard].flow - inbound_arcs[shard].flow
        for shard in zone_by_shard
    }
    shards_by_zone = defaultdict(list)
    for shard, zone in zone_by_shard.items():
        shards_by_zone[zone].append(shard)
    # Match shards within each zone first. The remainder is the cross-zone flow through the backbone node.
    return [
        transfer
        for shards in (*shards_by_zone.values(), list(zone_by_shard))
        for transfer in _match_surplus_to_deficit(shards, surplus)
    ]


def _match_surplus_to_deficit(
    shards: list[int], surplus: dict[int, int]
) -> list[Transfer]:
    """Return transfers from ``shards`` with a surplus to those with a deficit, updating ``surplus`` in place."""
    targets = deque(shard for shard in shards if surplus[shard] < 0)
    transfers = []
    for source in shards:
        while surplus[source] > 0 and targets:
            size = min(surplus[source], -surplus[targets[0]])
            transfers.append(Transfer(source, targets[0], size))
            surplus[source] -= size
            surplus[targets[0]] += size
            if not surplus[targets[0]]:
                targets.popleft()
    return transfers
