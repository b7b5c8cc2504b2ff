"""Attribute each page's rank change between two crawls to the pages that link to it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from linkloom.operators.graph import open_graph
from linkloom.operators.walks import DAMPING, ITERATIONS, RankConfig, PageRankRunner
from linkloom.scratch import checkpoint, keeping_only_result, materialize


@keeping_only_result
def explain_rank_changes(
    old: DataFrame,
    new: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Return `old_rank`, `new_rank` and their breakdown for every page in either edge table.

    Contributions in the last iteration are summed by source: `lost` from pages that link to this
    one only in the old graph, `gained` from those that do so only in the new, and `kept_old` and
    `kept_new` from those that do in both. The two rankings share one pass over the links.
    """
    edges = old.select("src", "dst", lit(False)).union(
        new.select("src", "dst", lit(True))
    )
    configs = {
        f"{crawl}_rank": RankConfig(damping, shares=crawl) for crawl in ("old", "new")
    }
    old_contrib = col("old") * col("old_rank")
    new_contrib = col("new") * col("new_rank")
    contributions = {
        "lost": when(new_contrib.isNull(), old_contrib),
        "gained": when(old_contrib.isNull(), new_contrib),
        "kept_old": when(new_contrib.isNotNull(), old_contrib),
        "kept_new": when(old_contrib.isNotNull(), new_contrib),
    }

    with open_graph(materialize(edges.toDF("src", "dst", "is_new")), load=2) as graph:
        is_new = col("is_new")
        links = graph.shares(old=F.sum(when(~is_new, 1)), new=F.sum(when(is_new, 1)))
        runner = PageRankRunner(graph, links)
        previous_state = (
            runner.start(configs)
            if iterations == 1
            else runner.run(configs, iterations - 1)
        )
        aggregates = [
            (damping * F.sum(contrib)).alias(name)
            for name, contrib in contributions.items()
        ]
        totals = checkpoint(links.gather(previous_state, *aggregates))

    pages = graph.pages.join(totals, "id", "left").fillna(0.0, list(contributions))
    return pages.select(
        "page",
        (1 - damping + col("lost") + col("kept_old")).alias("old_rank"),
        (1 - damping + col("gained") + col("kept_new")).alias("new_rank"),
        *contributions,
    )
