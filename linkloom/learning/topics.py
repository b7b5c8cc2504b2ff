"""Infer page topics by label propagation.

Sites are added as vertices connected to their pages. In each iteration a vertex adopts the topic
with the most votes among its neighbours, and propagates it with a weight based on its confidence.
Labelled pages keep their topic. Iteration stops when no new vertex is assigned one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    max_by,
    rint,
    struct,
    when,
)

from linkloom.operators.edges import drop_self_loops, degrees
from linkloom.operators.graph import Links, open_graph
from linkloom.operators.iteration import Step, iterate_until_stable
from linkloom.operators.ordering import with_position
from linkloom.operators.sites import get_page_sites
from linkloom.operators.skew import skew_lookup_join
from linkloom.scratch import (
    checkpoint,
    keeping_only_result,
    materialize,
    materialize_with_metrics,
)

# Weight of a page-to-site edge, relative to 1 for a page-to-page edge.
SITE_WEIGHT = 3.0

# Votes for up to this many topics are aggregated as separate columns in one row per vertex.
_TOPICS_PER_ROW = 12


@keeping_only_result
def infer_topics(edges: DataFrame, catalog: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `page` and `predicted_topic` for every page in `edges`.

    `labels` has `page` and `topic`; labels for pages outside the graph are ignored. A page with no
    path to a labelled page gets the most frequent topic, or null if there are no labels.
    """
    pages = materialize(
        degrees(edges)
        .select("page")
        .join(labels.select("page", col("topic").alias("given")), "page", "left")
        .join(get_page_sites(catalog), "page", "left")
    )
    labelled = pages.filter(col("given").isNotNull())
    topics = with_position(labelled.groupBy("given").count(), ["given"])
    topics, metrics = materialize_with_metrics(
        topics.withColumnRenamed("position", "topic"), size=count("*")
    )
    page_edges = drop_self_loops(edges).select(_vertex("src"), _vertex("dst"), lit(1.0))
    site_edges = pages.filter(col("site").isNotNull())
    site_edges = site_edges.select(
        _vertex("page"), _vertex("site", is_site=True), lit(SITE_WEIGHT)
    )

    with open_graph(page_edges.union(site_edges).toDF("src", "dst", "weight")) as graph:
        links = graph.links("both", F.max("weight"))
        seeds = skew_lookup_join(labelled, topics, "given").select(
            _vertex("page"), "topic"
        )
        seeds = checkpoint(
            graph.numbered(seeds.toDF("page", "given"), "left").repartition("id")
        )
        initial = seeds.select(
            "id", col("given").alias("topic"), lit(1.0).alias("strength")
        )
        step = _label_propagation_step(links, seeds, metrics["size"])
        inferred = iterate_until_stable(initial.dropna(), step, count("*"))

    inferred = graph.named(skew_lookup_join(inferred, topics, "topic")).filter(
        ~col("page.is_site")
    )
    inferred = inferred.select("page.name", "given").toDF("page", "topic")
    default_topic = topics.agg(max_by("given", struct("count", "given")))
    topic = coalesce("given", "topic", default_topic.scalar()).alias("predicted_topic")
    return pages.join(inferred, "page", "left").select("page", topic)


def _vertex(name: str, is_site: bool = False) -> Column:
    return struct(lit(is_site).alias("is_site"), col(name).alias("name"))


def _label_propagation_step(links: Links, seeds: DataFrame, topic_count: int) -> Step:
    """Build a propagation step over the `id`, `topic` and `strength` of vertices with a topic.

    Topics are numbered from 1 in sort order. If vote totals are equal to nine decimal places, the
    highest topic number breaks the tie.
    """
    width = min(max(topic_count, 2), _TOPICS_PER_ROW)
    slot = (col("topic") - 1) % width
    message_cols = (
        "id",
        "strength",
        slot.alias("slot"),
        (col("topic") - slot).alias("first"),
    )
    vote = col("strength") * col("weight")
    vote_cols = [f"votes_{n}" for n in range(width)]
    sums = [
        F.sum(when(col("slot") == n, vote)).alias(name)
        for n, name in enumerate(vote_cols)
    ]

    fits_one_row = topic_count <= width
    keys, first_topic = (
        (["dst"], lit(1)) if fits_one_row else (["dst", "first"], col("first"))
    )
    max_votes = greatest(*vote_cols)
    top_slots = [
        when(_quantise_votes(col(name)) == _quantise_votes(max_votes), n)
        for n, name in enumerate(vote_cols)
    ]
    top_topic = (first_topic + greatest(*top_slots)).alias("topic")
    total = sum(coalesce(name, lit(0.0)) for name in vote_cols).alias("total")
    result_cols = col("dst").alias("id"), top_topic, max_votes.alias("most"), total

    topic = coalesce("given", "topic").alias("topic")
    confidence = col("most") / (col("total") + 1)
    strength = when(col("given").isNull(), confidence).otherwise(1.0).alias("strength")

    def step(state: DataFrame) -> DataFrame:
        top_topics = (
            links.send(state.select(*message_cols))
            .groupBy(*keys)
            .agg(*sums)
            .select(*result_cols)
        )
        if not fits_one_row:
            top_topics = top_topics.groupBy("id").agg(
                max_by("topic", struct(_quantise_votes(col("most")), "topic")).alias(
                    "topic"
                ),
                F.max("most").alias("most"),
                F.sum("total").alias("total"),
            )
        updated = seeds.join(top_topics.hint("shuffle_hash"), "id", "left")
        return updated.select("id", topic, strength).dropna()

    return step


def _quantise_votes(votes: Column) -> Column:
    return rint(votes * 1e9)
