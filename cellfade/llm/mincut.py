"""Binary labelling by a minimum cut (Greig, Porteous and Seheult, 1989)."""

from collections import deque
from collections.abc import Iterable, Sequence


def solve_min_cut(
    unary_costs: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the minimum-cost labelling, where an edge ``(u, v, weight)`` costs ``weight`` if its nodes' labels differ.

    A positive unary cost penalizes labelling a node false and is its capacity from the source. A negative one penalizes
    true and gives its capacity to the sink. Flow is pushed along shortest augmenting paths until none remain, and nodes
    still reachable from the source are labelled true. Ties go to the labelling with the fewest true nodes.
    """
    excess = list(unary_costs)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, weight in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + weight

    is_source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not is_source_side[start]:
            parents, end = _find_augmenting_path(
                start, excess, residual, is_source_side
            )
            if end is None:
                # Later augmentations cannot reconnect these nodes to the sink, so exclude them from future searches.
                for node in parents:
                    is_source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((parents[node], node))
                node = parents[node]
            flow = min(
                excess[start],
                -excess[end],
                *(residual[tail][head] for tail, head in path)
            )
            excess[start] -= flow
            excess[end] += flow
            for tail, head in path:
                residual[tail][head] -= flow
                residual[head][tail] += flow
    return is_source_side


def _find_augmenting_path(
    start: int,
    excess: list[int],
    residual: list[dict[int, int]],
    is_source_side: list[bool],
) -> tuple[dict[int, int], int | None]:
    """Search breadth-first for a node with capacity to the sink. Return the parent map and the node (None if absent)."""
    parents, queue = {start: start}, deque([start])
    while queue:
        node = queue.popleft()
        if excess[node] < 0:
            return parents, node
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in parents and not is_source_side[neighbour]:
                parents[neighbour] = node
                queue.append(neighbour)
    return parents, None
