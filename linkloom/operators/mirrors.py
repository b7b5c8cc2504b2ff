"""Mirror detection: find pages with near-duplicate sets of link targets.

Pages with identical target sets are first deduplicated to one representative. Representatives are
then joined only on their rarest targets using prefix filtering (Xiao et al., 2008), which has no
false negatives and keeps popular targets out of the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from linkloom.operators.components import name_groups, weak_components
from linkloom.operators.edges import drop_self_loops, target_sets
from linkloom.operators.ordering import with_group_position
from linkloom.operators.overlaps import count_shared
from linkloom.operators.page_ids import assign_page_ids
from linkloom.operators.skew import find_hot_keys, skew_lookup_join, salted_join
from linkloom.scratch import keeping_only_result, materialize

# Floating-point tolerance, so rounding error cannot exclude a match at an exact integer bound.
_EPSILON = 1e-6


@keeping_only_result
def mirror_pages(
    edges: DataFrame, min_similarity: float = 0.8, min_targets: int = 8
) -> DataFrame:
    """Return pairs (`page_a`, `page_b`) whose targets' Jaccard `similarity` meets the threshold."""
    members, similar_pairs = _similar_sets(edges, min_similarity, min_targets)
    duplicate_sets = members.groupBy("model").count().filter(col("count") > 1)
    set_pairs = materialize(
        similar_pairs.union(duplicate_sets.select("model", "model", lit(1.0)))
    )

    # Join fan-out is bounded by the output: every row belongs to a result pair or its reverse.
    partial_pairs = materialize(salted_join(members.toDF("a", "first"), set_pairs, "a"))
    pairs = salted_join(members.toDF("b", "second"), partial_pairs, "b")
    return pairs.filter((col("a") != col("b")) | (col("first") < col("second"))).select(
        least("first", "second").alias("page_a"),
        greatest("first", "second").alias("page_b"),
        "similarity",
    )


@keeping_only_result
def mirror_groups(
    edges: DataFrame, min_similarity: float = 0.8, min_targets: int = 8
) -> DataFrame:
    """Return each mirrored `page` with its `mirror_group` and `mirror_group_size`.

    Groups are the connected components of the `mirror_pages` pairs, named after their first page.
    They need only one row per page rather than one per pair.
    """
    members, similar_pairs = _similar_sets(edges, min_similarity, min_targets)
    components = weak_components(similar_pairs.select("a", "b").toDF("src", "dst"))
    components = components.select(col("page").alias("model"), "component")
    label = coalesce("component", "model").alias("label")
    labelled = skew_lookup_join(members, components, "model", "left").select(
        "page", label
    )
    return (
        name_groups(labelled, "mirror_group")
        .filter("mirror_group_size > 1")
        .drop("label")
    )


def _similar_sets(
    edges: DataFrame, min_similarity: float, min_targets: int
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate target sets and find the similar ones.

    Return each `page` with its representative (`model`), and the pairs of representatives
    (`a`, `b`) whose `similarity` is at least `min_similarity`.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"Similarity must lie above 0 and up to 1, not {min_similarity}"
        )
    graph = assign_page_ids(drop_self_loops(edges))
    links = materialize(graph.edges.select("src", "dst").distinct())
    hot = find_hot_keys(links, "src", "dst")

    eligible_sets = target_sets(links).filter(col("set.size") >= min_targets)
    members = materialize(
        eligible_sets.join(graph.pages.select(col("id").alias("src"), "page"), "src")
    )
    representatives = members.groupBy("set").agg(F.min("src").alias("src"))

    in_degrees = graph.pages.select(col("id").alias("dst"), "in_degree")
    targets = skew_lookup_join(
        skew_lookup_join(links, representatives, "src", hot=hot),
        in_degrees,
        "dst",
        hot=hot,
    )
    targets = materialize(
        with_group_position(targets, "src", ["in_degree", "dst"], hot=hot)
    )
    overlap = col("shared")
    similarity = (overlap / (col("size_a") + col("size_b") - overlap)).alias(
        "similarity"
    )
    pairs = count_shared(_candidate_pairs(targets, min_similarity), links).select(
        "a", "b", similarity
    )
    members = skew_lookup_join(
        members, representatives.toDF("set", "model"), "set"
    ).select("model", "page")
    return materialize(members), materialize(
        pairs.filter(col("similarity") >= min_similarity)
    )


def _candidate_pairs(targets: DataFrame, threshold: float) -> DataFrame:
    """Return pairs of a smaller set `a` and a larger `b` that pass prefix and positional filters."""

    def select_prefix(side: str, min_overlap_ratio: float) -> DataFrame:
        max_unmatched = col("set.size") * (1 - min_overlap_ratio) + _EPSILON
        prefix_targets = targets.filter(
            (col("position") - 1 <= max_unmatched) & (col("in_degree") > 1)
        )
        return prefix_targets.select("dst", "src", "set", "position").toDF(
            "dst", side, f"set_{side}", f"position_{side}"
        )

    def count_remaining(side: str) -> Column:
        return col(f"set_{side}.size") - col(f"position_{side}") + 1

    overlap_factor = threshold / (1 + threshold)
    prefix_a = select_prefix("a", 2 * overlap_factor)
    prefix_b = select_prefix("b", threshold)
    min_overlap = (col("set_a.size") + col("set_b.size")) * overlap_factor - _EPSILON
    return (
        salted_join(prefix_b, prefix_a, "dst")
        .filter(col("set_a") < col("set_b"))
        .filter(least(count_remaining("a"), count_remaining("b")) >= min_overlap)
        .select(
            "a",
            "b",
            col("set_a.size").alias("size_a"),
            col("set_b.size").alias("size_b"),
        )
        .distinct()
    )
