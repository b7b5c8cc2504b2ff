"""Weakly and strongly connected components. A component is named after its first page."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    least,
    max_by,
    posexplode,
    struct,
    when,
)

from linkloom.operators.edges import counted_edges, distinct_links, label_ends
from linkloom.operators.graph import LinkGraph, open_graph
from linkloom.operators.links import resolve_redirects
from linkloom.operators.propagation import propagate_bidirectional, propagate_minimum
from linkloom.operators.skew import HotKeys, find_hot_keys, skew_lookup_join
from linkloom.scratch import checkpoint, keeping_only_result, materialize

STEPS_PER_CONTRACTION = 20

_MIN_ID_SENTINEL = -(2**63)


def name_groups(members: DataFrame, name: str) -> DataFrame:
    """Add each `label` group's minimum `page` as `<name>` and its row count as `<name>_size`."""
    members = checkpoint(members)
    groups = members.groupBy("label").agg(
        F.min("page").alias(name), count("*").alias(f"{name}_size")
    )
    return skew_lookup_join(members, groups, "label")


@keeping_only_result
def weak_components(edges: DataFrame) -> DataFrame:
    """Return `page`, `component` and `component_size`, ignoring link direction.

    The minimum id is propagated for a limited number of steps. If it has not converged, pages with
    equal labels are contracted and the much smaller graph is solved recursively, so the total number
    of steps is logarithmic in the length of the longest path.
    """
    with open_graph(edges) as graph:
        seeds = graph.pages.select("id", col("id").alias("value"))
        labels, converged = propagate_minimum(
            graph, "both", seeds, max_steps=STEPS_PER_CONTRACTION
        )
    labels = labels.toDF("id", "label")
    if not converged:
        labelled_edges = _label_links(
            graph, labels, find_hot_keys(graph.edges, "src", "dst")
        )
        contracted = distinct_links(
            labelled_edges.select("src_label", "dst_label").toDF("src", "dst")
        )
        merged = weak_components(materialize(contracted)).withColumnRenamed(
            "page", "label"
        )
        labels = skew_lookup_join(labels, merged, "label", "left")
        labels = labels.select("id", coalesce("component", "label").alias("label"))
    return name_groups(graph.named(labels), "component").drop("label")


@keeping_only_result
def strong_components(edges: DataFrame) -> DataFrame:
    """Return `page`, `component`, `component_size` and `is_trap` for strongly connected components.

    A trap is a component with internal links but no outgoing links.
    """
    graph, labels, hot_keys = _label_strong_components(edges)
    is_trap = bool_and(col("src_label") == col("dst_label")).alias("is_trap")
    by_component = _label_links(graph, labels, hot_keys).groupBy(
        col("src_label").alias("label")
    )
    labels = skew_lookup_join(
        labels, by_component.agg(is_trap).filter("is_trap"), "label", "left"
    )
    members = name_groups(graph.named(labels).fillna({"is_trap": False}), "component")
    return members.select("page", "component", "component_size", "is_trap")


def _label_strong_components(
    edges: DataFrame, is_thin: bool = False
) -> tuple[LinkGraph, DataFrame, HotKeys]:
    """Return the closed graph, a component `label` for each `id`, and the graph's hot keys.

    Each page gets the minimum id that reaches it and the minimum id that it reaches. If the two are
    equal, it belongs to that page's component. Otherwise the pair identifies a subgraph (`zone`). No
    component spans two zones, so the links within zones are trimmed and then solved recursively.
    """
    with open_graph(edges) as graph:
        # Pivot on the best-connected page, which resolves the giant component in this pass.
        pivot_id = max_by("id", struct(least("in_degree", "out_degree"), "id"))
        is_pivot = col("id").eqNullSafe(graph.pages.agg(pivot_id).first()[0])
        seeds = graph.pages.select(
            "id", when(is_pivot, _MIN_ID_SENTINEL).otherwise(col("id")).alias("value")
        )
        min_ids = propagate_bidirectional(graph, seeds, is_thin=is_thin)
        hot_keys = graph.hot_sources("both")

    is_resolved = col("above") == col("below")
    zones = min_ids.filter(~is_resolved).select(
        "id", struct("above", "below").alias("zone")
    )
    zone_links = _label_links(graph, zones, hot_keys).filter(
        col("src_zone") == col("dst_zone")
    )
    zone_links = _trim_acyclic_pages(materialize(distinct_links(zone_links)))
    root = col("id")
    if not zone_links.isEmpty():
        subgraph, labels, _ = _label_strong_components(zone_links, is_thin=True)
        roots = name_groups(subgraph.named(labels), "root").select(
            col("page").alias("id"), "root"
        )
        min_ids = min_ids.join(roots, "id", "left")
        root = coalesce("root", "id")
    label = when(is_resolved, col("above")).otherwise(root)
    return graph, materialize(min_ids.select("id", label.alias("label"))), hot_keys


def _trim_acyclic_pages(links: DataFrame) -> DataFrame:
    """Drop the links of pages that trivially cannot be on a cycle.

    These are pages with no in-links or no out-links, and chains of any length whose only backward
    path, or only forward path, ends at such a page.
    """
    if links.isEmpty():
        return links
    endpoints = links.select(
        posexplode(array("src", "dst")).alias("way", "page"), "src", "dst"
    )
    neighbour = when(col("way") == 0, col("dst")).otherwise(col("src"))
    # Hops are keyed by direction and page. A row exists if the page has links in that direction.
    only_neighbour = when(
        count("*") == 1, struct("way", F.min(neighbour).alias("page"))
    )
    hops = endpoints.groupBy("way", "page").agg(only_neighbour.alias("redirect_to"))
    hops = materialize(hops.select(struct("way", "page").alias("page"), "redirect_to"))

    forks = hops.filter(col("redirect_to").isNull()).select("page")
    chains = resolve_redirects(hops)
    cycles = chains.filter(col("final_page").isNull()).select("page")
    chains_to_forks = skew_lookup_join(
        chains, forks.toDF("final_page"), "final_page", "semi"
    ).select("page")
    direction_counts = (
        forks.union(cycles)
        .union(chains_to_forks)
        .groupBy(col("page.page").alias("page"))
        .count()
    )
    return materialize(
        label_ends(
            links,
            materialize(direction_counts.filter(col("count") == 2).select("page")),
        )
    )


def _label_links(
    graph: LinkGraph, page_attrs: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    return label_ends(
        counted_edges(graph.edges),
        page_attrs.withColumnRenamed("id", "page"),
        hot=hot_keys,
    )
