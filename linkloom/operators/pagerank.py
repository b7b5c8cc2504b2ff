"""PageRank for a fixed number of iterations, from edge tables and adjacency lists.

There are two modes. `retain` ranks every page: one without in-links stays at 1 - damping and keeps
contributing rank. `prune` keeps only the pages that received a contribution in the last iteration,
so dropping a page without in-links cascades along its out-links.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from linkloom.operators.graph import open_graph
from linkloom.operators.iteration import union_iterations
from linkloom.operators.local_links import partition_normalised_links
from linkloom.operators.state import (
    compute_contributions,
    init_ranks,
    aggregate_page_degrees,
    to_edges,
)
from linkloom.operators.walks import (
    DAMPING,
    INITIAL_RANK,
    ITERATIONS,
    RankConfig,
    PageRankRunner,
    RankConfigs,
)


def run_pagerank(
    edges: DataFrame,
    configs: RankConfigs,
    iterations: int = ITERATIONS,
    *,
    weight: Column | None = None,
    attributes: DataFrame | None = None,
    by_host: bool = False,
) -> DataFrame:
    """Run PageRank and return `page`, `out_degree`, `in_degree` and one rank column per config.

    `weight` aggregates the edges between two pages and defaults to their count. `attributes` has
    the columns that the configs reference, keyed by `page`. `by_host` co-locates the pages of a
    host in one partition, which trades extra compute for less shuffle without changing the ranks.
    """
    with open_graph(edges) as graph:
        links = (
            partition_normalised_links(graph, weight)
            if by_host
            else graph.shares(weight)
        )
        ranks = PageRankRunner(graph, links, attributes).run(configs, iterations)
    return graph.pages.join(ranks.select("id", *configs), "id").drop("id")


def rank_edges(
    edges: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    initial: float = INITIAL_RANK,
    *,
    weight: Column | None = None,
    by_host: bool = False,
) -> DataFrame:
    """Return `page` and `rank` for every edge endpoint, in `retain` mode.

    Pages may be of any orderable type.
    """
    configs = {"rank": RankConfig(damping, initial)}
    ranks = run_pagerank(edges, configs, iterations, weight=weight, by_host=by_host)
    return ranks.select("page", "rank")


def pagerank_retain(
    adjacency: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    initial: float = INITIAL_RANK,
) -> DataFrame:
    """Return `page` and `rank` for every page that has an adjacency list or an in-link.

    Multiple rows for the same page are treated as one concatenated adjacency list.
    """
    with open_graph(to_edges(adjacency), aggregate_page_degrees(adjacency)) as graph:
        ranks = PageRankRunner(graph).run(
            {"rank": RankConfig(damping, initial)}, iterations
        )
    return graph.named(ranks).select("page", "rank")


def pagerank_prune(
    adjacency: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    initial: float = INITIAL_RANK,
) -> DataFrame:
    """Return `page` and `rank` for the pages reachable by a walk of length `iterations`.

    Multiple rows for the same page are not merged: each adds `initial` to the page's initial rank,
    and each distributes the page's full rank.
    """
    configs = {"rank": RankConfig(damping, col("start"), prune=True)}
    contributions = compute_contributions(init_ranks(adjacency, 1.0))
    with open_graph(
        contributions, aggregate_page_degrees(adjacency, start=lit(initial))
    ) as graph:
        ranks = PageRankRunner(graph, graph.links(weight=F.sum("share"))).run(
            configs, iterations
        )
    return graph.named(ranks.filter(col("rank").isNotNull())).select("page", "rank")


def rank_history(
    adjacency: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    initial: float = INITIAL_RANK,
) -> DataFrame:
    """Return `iteration`, `page` and `rank` after each iteration in `retain` mode.

    Iteration 0 contains the input pages with their initial rank.
    """
    with open_graph(to_edges(adjacency), aggregate_page_degrees(adjacency)) as graph:
        states = PageRankRunner(graph).trace(
            {"rank": RankConfig(damping, initial)}, iterations
        )
    initial_ranks = init_ranks(
        adjacency.select(lit(0).alias("iteration"), "page").distinct(), initial
    )
    return initial_ranks.unionByName(
        graph.named(union_iterations(states)).select(*initial_ranks.columns)
    )
