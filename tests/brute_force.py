"""Pure Python reference implementations of the graph algorithms, for small graphs."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping

Edges = list[tuple[str, str]]


def get_pages(edges: Edges) -> set[str]:
    return {page for edge in edges for page in edge}


def compute_ranks(
    edges: Edges, iterations: int, teleport: Mapping[str, float] | None = None
) -> dict[str, float]:
    """Compute PageRank starting from the `teleport` weights (1 for every page by default)."""
    teleport = {
        page: 1.0 if teleport is None else teleport.get(page, 0.0)
        for page in get_pages(edges)
    }
    out_degree = Counter(src for src, _ in edges)
    ranks = teleport
    for _ in range(iterations):
        prev_ranks = ranks
        ranks = {page: 0.15 * weight for page, weight in teleport.items()}
        for src, dst in edges:
            ranks[dst] += 0.85 * prev_ranks[src] / out_degree[src]
    return ranks


def build_adjacency(edges: Iterable[tuple[str, str]]) -> dict[str, set[str]]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    return adjacency


def find_reachable(
    adjacency: dict[str, set[str]], start: str, max_hops: float = float("inf")
) -> set[str]:
    """Return the pages reachable from `start` within `max_hops`, including `start` itself."""
    visited, frontier, hops = {start}, {start}, 0
    while frontier and hops < max_hops:
        frontier = set().union(*(adjacency[page] for page in frontier)) - visited
        visited |= frontier
        hops += 1
    return visited


def find_strong_components(edges: Edges) -> set[tuple[str, str, int, bool]]:
    adjacency = build_adjacency(edges)
    reachable_from = {
        page: find_reachable(adjacency, page) for page in get_pages(edges)
    }
    rows = set()
    for page, reachable in reachable_from.items():
        component = {other for other in reachable if page in reachable_from[other]}
        rows.add(
            (
                page,
                min(component),
                len(component),
                bool(adjacency[page]) and component == reachable,
            )
        )
    return rows


def compute_modularity(edges: Edges, community: Mapping[str, str]) -> float:
    links = {frozenset(edge) for edge in edges if edge[0] != edge[1]}
    num_internal = sum(community[a] == community[b] for a, b in links)
    volumes = Counter(community[page] for link in links for page in link)
    return num_internal / len(links) - sum(
        (volume / (2 * len(links))) ** 2 for volume in volumes.values()
    )


def compute_core_numbers(edges: Edges) -> dict[str, int]:
    """Compute k-core numbers by repeatedly removing the page with the lowest degree."""
    adjacency = build_adjacency(
        edge for a, b in edges if a != b for edge in ((a, b), (b, a))
    )
    core_numbers, k = {}, 0
    while adjacency:
        page = min(adjacency, key=lambda page: len(adjacency[page]))
        k = core_numbers[page] = max(k, len(adjacency[page]))
        for neighbour in adjacency.pop(page):
            adjacency[neighbour].remove(page)
    return core_numbers
