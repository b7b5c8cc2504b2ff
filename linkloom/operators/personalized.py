"""Personalized and topic-sensitive PageRank, where every teleport returns to a seed page."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from linkloom.operators.graph import LinkGraph, open_graph
from linkloom.operators.iteration import check_iterations, union_all
from linkloom.operators.ordering import with_group_position, with_position
from linkloom.operators.skew import skew_lookup_join
from linkloom.operators.walks import DAMPING, ITERATIONS, RankConfig, PageRankRunner
from linkloom.scratch import checkpoint

TOPICS_PER_RUN = 16

# Samples per edge in one personalized PageRank step, assuming one page in ten is an origin.
_PIECES_PER_EDGE = 10

_VISIT = ["origin", "id", "out_degree"]


def rank_by_topic(
    edges: DataFrame,
    seed_pages: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Return `topic`, `page` and `rank` for every page reachable from a topic's seed pages.

    `seed_pages` has `topic` and `page`. A topic's teleport probability is split evenly among its
    seed pages that are in the graph. Topics are ranked in batches of `TOPICS_PER_RUN`.
    """
    with open_graph(edges, load=TOPICS_PER_RUN // 2) as graph:
        seeds = seed_pages.select("topic", "page").distinct()
        seeds = checkpoint(seeds.join(graph.pages, "page", "semi"))
        teleport_probs = seeds.groupBy("topic").agg((1 / count("*")).alias("jump"))
        topics = with_position(teleport_probs, ["topic"], "number")
        seeds = skew_lookup_join(seeds, topics, "topic")

        links, batch_results = graph.shares(), []
        max_topic_id = max(topics.count(), 1)
        for batch_start in range(1, max_topic_id + 1, TOPICS_PER_RUN):
            topic_ids = range(batch_start, max_topic_id + 1)[:TOPICS_PER_RUN]
            configs = {
                f"rank_{topic_id}": _build_topic_config(topic_id, damping)
                for topic_id in topic_ids
            }
            state = PageRankRunner(
                graph, links, _build_teleport_columns(seeds, topic_ids)
            ).run(configs, iterations)
            ranks_by_topic_id = map_from_arrays(lit(list(topic_ids)), array(*configs))
            batch_results.append(
                state.select("id", explode(ranks_by_topic_id).alias("number", "rank"))
            )

    ranks = skew_lookup_join(
        union_all(batch_results).filter(col("rank") > 0), topics, "number"
    )
    return graph.named(ranks).select("topic", "page", "rank")


def estimate_personal_ranks(
    edges: DataFrame,
    origins: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    *,
    min_score: float = 0.02,
    min_mass: float = 0.001,
) -> DataFrame:
    """Estimate personalized PageRank for many origins, returning `origin`, `page` and `score`.

    Exact results would need a row for every origin and page. Instead, rank propagates in samples
    of at least `min_mass`. When a page has too little mass to cover all its out-edges, they are
    sampled systematically, with probabilities that keep every score unbiased. An origin therefore
    has at most 1 / min_mass rows per step, even if it reaches high-degree pages, and a score's
    standard error is around sqrt(min_mass * score) or less. Sampling is hash-based, so it is
    deterministic across retries.
    """
    check_iterations(iterations)
    with open_graph(edges, load=_PIECES_PER_EDGE) as graph:
        out_edges = graph.cache(_index_out_edges(graph).repartition("id", "exit")).hint(
            "shuffle_hash"
        )
        origin_pages = graph.pages.join(
            origins.select("page").distinct(), "page", "semi"
        )
        frontier = origin_pages.select(col("id").alias("origin"), "id", "out_degree")
        frontier = checkpoint(
            frontier.withColumn("mass", lit(1.0)).repartition(*_VISIT)
        )
        scores = []
        for step in range(iterations):
            scores.append(frontier.withColumn("mass", col("mass") * (1 - damping)))
            frontier = checkpoint(
                _sample_out_edges(frontier, col("mass") * damping, min_mass, step)
                .join(out_edges, ["id", "exit"])
                .groupBy("origin", col("dst").alias("id"), "out_degree")
                .agg(F.sum("mass").alias("mass"))
            )
        # All steps are co-partitioned, so summing their scores needs no extra shuffle.
        visits = union_all([*scores, frontier]).groupBy(*_VISIT)
        totals = visits.agg(F.sum("mass").alias("score")).drop("out_degree")
        totals = checkpoint(totals.filter(col("score") >= min_score))

    named_scores = skew_lookup_join(
        totals, graph.pages.select("id", col("page").alias("reached")), "id"
    )
    named_scores = graph.named(
        named_scores.select(col("origin").alias("id"), "reached", "score")
    )
    return named_scores.toDF("origin", "page", "score")


def _build_topic_config(topic_id: int, damping: float) -> RankConfig:
    teleport_prob = coalesce(f"jump_{topic_id}", lit(0.0))
    return RankConfig(damping, initial=teleport_prob, jump=teleport_prob)


def _build_teleport_columns(seeds: DataFrame, topic_ids: range) -> DataFrame:
    teleport_cols = [
        F.max(when(col("number") == topic_id, col("jump"))).alias(f"jump_{topic_id}")
        for topic_id in topic_ids
    ]
    return seeds.groupBy("page").agg(*teleport_cols)


def _index_out_edges(graph: LinkGraph) -> DataFrame:
    """Number each page's out-edges from 1.

    Returns the source `id`, the edge index `exit`, `dst` and the destination's `out_degree`.
    """
    edges = checkpoint(
        graph.edges.select("src", "dst", monotonically_increasing_id().alias("n"))
    )
    edges = with_group_position(
        edges, "src", ["dst", "n"], "exit", graph.hot_sources("forward")
    )
    targets = graph.pages.select(col("id").alias("dst"), "out_degree")
    edges = edges.select(col("src").alias("id"), "exit", "dst")
    return skew_lookup_join(edges, targets, "dst", hot=graph.hot_sources("backward"))


def _sample_out_edges(
    frontier: DataFrame, sent: Column, min_mass: float, step: int
) -> DataFrame:
    """Split each row's outgoing mass `sent` evenly over sampled out-edges, indexed by `exit`."""

    def hash_randint(salt: str, upper_bound: Column) -> Column:
        return pmod(xxhash64("origin", "id", lit(step), lit(salt)), upper_bound)

    degree = col("out_degree")
    # Stochastically round mass below `min_mass` up to `min_mass` or down to zero.
    is_sampled = sent > min_mass * hash_randint("survival", lit(2**40)) / 2**40
    samples = frontier.filter((degree > 0) & is_sampled).withColumns(
        {
            "pieces": least(degree, greatest(floor(sent / min_mass), lit(1))),
            "mass": greatest(sent, lit(min_mass)),
            "offset": hash_randint("offset", degree),
        }
    )
    samples = samples.withColumn("piece", explode(sequence(lit(1), "pieces")))
    edge_index = (
        col("offset") + floor(col("piece") * degree / col("pieces"))
    ) % degree + 1
    mass = col("mass") / col("pieces")
    return samples.select("origin", "id", edge_index.alias("exit"), mass.alias("mass"))
