"""The damped random walk underlying every PageRank variant in this library.

    rank'(v) = (1 - damping) * jump(v) + damping * sum of rank(u) * share(u, v) over links u -> v

Dangling pages (those with no out-links) contribute no rank, and ranks are not normalized.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from linkloom.operators.graph import LinkGraph, Links
from linkloom.operators.iteration import checkpoint_block_sizes, iterate_with_history
from linkloom.operators.local_links import PartitionedLinks
from linkloom.scratch import checkpoint

# Defaults: ten iterations from an initial rank of 1.0, following a link with probability 0.85.
ITERATIONS = 10
INITIAL_RANK = 1.0
DAMPING = 0.85


def validate_damping(damping: float) -> None:
    """Raise `ValueError` if the damping factor is not in [0, 1]."""
    if not 0 <= damping <= 1:
        raise ValueError(f"Damping must lie between 0 and 1, not {damping}")


@dataclass(frozen=True, eq=False)
class RankConfig:
    """Parameters for one PageRank computation.

    `initial` and `jump` (teleport weight) are constants, or expressions over pages and attributes.
    With `prune`, a page with no incoming contributions gets a null rank and stops contributing.
    `shares` names the link column holding the fraction of the source's rank each link carries.
    """

    damping: float = DAMPING
    initial: float | Column = INITIAL_RANK
    jump: float | Column = 1.0
    prune: bool = False
    shares: str = "weight"

    def __post_init__(self) -> None:
        validate_damping(self.damping)

    def next_rank(self, incoming_sum: Column) -> Column:
        """Compute a page's next rank. `incoming_sum` is null if it received no contributions."""
        if not self.prune:
            incoming_sum = coalesce(incoming_sum, lit(0.0))
        return (1 - self.damping) * lit(self.jump) + self.damping * incoming_sum


RankConfigs = Mapping[str, RankConfig]


class PageRankRunner:
    """Runs PageRank on a graph, computing multiple configs in the same pass as one column each.

    The weights in `links` are the fractions of rank that each link carries; by default a page's
    rank is split equally across its edges. `attributes` must have at most one row per `page` and is
    left-joined, so its columns are null for unmatched pages.

    A state has one row per page, with the links' `keys`, `out_degree` and a rank column per config.
    """

    def __init__(
        self,
        graph: LinkGraph,
        links: Links | PartitionedLinks | None = None,
        attributes: DataFrame | None = None,
    ):
        self.links = graph.shares() if links is None else links
        pages = graph.pages.drop("in_degree")
        if attributes is not None:
            pages = pages.join(attributes, "page", "left")
        self._pages = graph.cache(self.links.place(pages))

    def start(self, configs: RankConfigs) -> DataFrame:
        """Return the initial state."""
        initial_ranks = [
            lit(config.initial).cast("double").alias(name)
            for name, config in configs.items()
        ]
        return self._pages.select(*self.links.keys, "out_degree", *initial_ranks)

    def advance(
        self, state: DataFrame, configs: RankConfigs, steps: int = 1
    ) -> DataFrame:
        """Build the lazy plan for the state after `steps` more iterations, at one shuffle each."""

        def build_sum_exprs(rank_exprs: Mapping[str, Column]) -> list[Column]:
            contributions = {
                name: rank * col(configs[name].shares)
                for name, rank in rank_exprs.items()
            }
            return [
                F.sum(contribution).alias(name)
                for name, contribution in contributions.items()
            ]

        def join_all_pages(totals: DataFrame) -> DataFrame:
            return self._pages.join(
                totals.hint("shuffle_hash"), self.links.keys, "left"
            )

        rank_exprs = {
            name: config.next_rank(col(name)) for name, config in configs.items()
        }
        next_sum_exprs = build_sum_exprs(rank_exprs) if steps > 1 else []
        totals = self.links.gather(
            state, *build_sum_exprs({name: col(name) for name in configs})
        )
        for _ in range(steps - 1):
            # With a constant `jump`, rank depends only on the incoming sum, so skip the page join.
            if any(isinstance(config.jump, Column) for config in configs.values()):
                totals = join_all_pages(totals)
            totals = self.links.gather(totals, *next_sum_exprs, how="left")
        rank_cols = [rank.alias(name) for name, rank in rank_exprs.items()]
        return join_all_pages(totals).select(*self.links.keys, "out_degree", *rank_cols)

    def run(self, configs: RankConfigs, iterations: int = ITERATIONS) -> DataFrame:
        """Run all iterations and return the checkpointed final state."""
        state = self.start(configs)
        for block_size in checkpoint_block_sizes(iterations):
            state = checkpoint(self.advance(state, configs, block_size))
        return state

    def trace(
        self, configs: RankConfigs, iterations: int = ITERATIONS
    ) -> list[DataFrame]:
        """Run all iterations and return the checkpointed state after each one."""
        return iterate_with_history(
            self.start(configs), lambda state: self.advance(state, configs), iterations
        )
