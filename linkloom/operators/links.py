"""Link diffs, backlink indexing and redirect resolution for a crawl."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    sort_array,
    when,
)

from linkloom.operators.edges import counted_edges, distinct_links
from linkloom.operators.ordering import with_group_position
from linkloom.operators.skew import find_hot_keys, skew_lookup_join
from linkloom.operators.state import filter_rows_with_link_list, to_edges
from linkloom.scratch import checkpoint, checkpoint_with_metrics, materialize


def link_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the links `added` or `removed` between two adjacency tables.

    Only pages with a link list in both tables are compared. Order and duplicates are ignored.
    """
    old = old.select("page", "links", lit(False).alias("is_new"))
    link_lists = filter_rows_with_link_list(
        new.select("page", "links", lit(True).alias("is_new")).unionByName(old)
    )
    presence_flags = [
        bool_or("is_new").alias("in_new"),
        bool_or(~col("is_new")).alias("in_old"),
    ]
    in_both = col("in_new") & col("in_old")

    common_sources = (
        link_lists.groupBy(col("page").alias("src"))
        .agg(*presence_flags)
        .filter(in_both)
        .select("src")
    )
    changed_links = checkpoint(
        to_edges(link_lists).groupBy("src", "dst").agg(*presence_flags).filter(~in_both)
    )
    changed_links = skew_lookup_join(changed_links, common_sources, "src", "semi")
    change_type = when(col("in_new"), "added").otherwise("removed")
    return changed_links.select("src", "dst", change_type.alias("change"))


def backlink_blocks(edges: DataFrame, block_size: int = 1000) -> DataFrame:
    """Split each page's sorted, distinct `sources` into numbered blocks of at most `block_size`."""
    links = materialize(distinct_links(edges))
    hot = find_hot_keys(links, "dst")
    block_number = ((col("position") - 1) / block_size).cast("int") + 1
    blocks = (
        with_group_position(links, "dst", ["src"], hot=hot)
        .groupBy("dst", block_number.alias("block"))
        .agg(sort_array(collect_list("src")).alias("sources"))
    )
    source_counts = links.groupBy("dst").agg(count("*").alias("source_count"))
    return skew_lookup_join(blocks, source_counts, "dst", hot=hot).withColumnRenamed(
        "dst", "page"
    )


def resolve_redirects(catalog: DataFrame) -> DataFrame:
    """Resolve each `page` with a `redirect_to` to its `final_page` and count the `hops`.

    Both are null if the chain leads to a cycle. Pointer jumping doubles the distance covered in
    each iteration, so a chain of a million redirects takes twenty iterations.
    """
    chains = catalog.filter(col("redirect_to").isNotNull()).select(
        "page",
        col("redirect_to").alias("target"),
        lit(1).cast("bigint").alias("hops"),
        lit(False).alias("ended"),
    )
    unresolved_count = count_if(~col("ended"))
    chains, metrics = checkpoint_with_metrics(chains, open=unresolved_count)
    prev_metrics = None
    # A chain of n hops contains chains of all shorter lengths, so once an iteration resolves none,
    # all remaining chains lead to cycles.
    while metrics["open"] and metrics != prev_metrics:
        prev_metrics = metrics
        chains, metrics = checkpoint_with_metrics(
            _pointer_jump_step(chains), open=unresolved_count
        )
    return chains.select(
        "page",
        when(col("ended"), col("target")).alias("final_page"),
        when(col("ended"), col("hops")).cast("int").alias("hops"),
    )


def follow_redirects(edges: DataFrame, redirects: DataFrame) -> DataFrame:
    """Return `src`, `dst` and `copies`, replacing each `dst` with its final redirect target.

    `redirects` comes from `resolve_redirects`. Links that lead to a redirect cycle are unchanged.
    """
    final_pages = redirects.select(col("page").alias("dst"), "final_page")
    joined = skew_lookup_join(
        counted_edges(edges), final_pages, "dst", "left", find_hot_keys(edges, "dst")
    )
    return joined.select("src", coalesce("final_page", "dst").alias("dst"), "copies")


def _pointer_jump_step(chains: DataFrame) -> DataFrame:
    successors = chains.toDF("target", "next_target", "next_hops", "next_ended")
    extended_chains = skew_lookup_join(
        chains.filter(~col("ended")), successors, "target", "left"
    ).select(
        "page",
        coalesce("next_target", "target").alias("target"),
        (col("hops") + coalesce("next_hops", lit(0))).alias("hops"),
        coalesce("next_ended", lit(True)).alias("ended"),
    )
    # Without repartitioning, the union would add partitions on every iteration.
    return extended_chains.unionByName(chains.filter("ended")).repartition("page")
