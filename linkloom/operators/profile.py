"""Size and degree statistics for profiling a graph before ranking it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    inline,
    lit,
    posexplode,
    when,
)

from linkloom.operators.edges import (
    counted_edges,
    degrees,
    has_both_endpoints,
    valid_edges,
)
from linkloom.operators.sketches import estimate_frequent_items
from linkloom.operators.state import out_degree, to_edges


def graph_profile(edges: DataFrame) -> DataFrame:
    """Return one row of metrics: size, duplicates, self-loops, dangling/unlinked pages and skew."""
    # Each distinct pair appears once per endpoint; pair-level counts use only the source row.
    pairs = edges.groupBy("src", "dst").count()
    endpoints = pairs.select("*", posexplode(array("src", "dst")).alias("end", "page"))
    edge_count = col("count")
    is_source = col("end") == 0
    pages = endpoints.groupBy(
        when(has_both_endpoints(), col("page")).alias("page")
    ).agg(
        F.sum(when(is_source, edge_count)).alias("out_degree"),
        F.sum(when(~is_source, edge_count)).alias("in_degree"),
        count_if(is_source).alias("targets"),
        F.sum(when(is_source & (col("src") == col("dst")), edge_count)).alias("loops"),
    )

    is_valid = col("page").isNotNull()
    metrics = {
        "skipped_rows": F.sum(when(~is_valid, col("out_degree"))),
        "edge_count": F.sum(when(is_valid, col("out_degree"))),
        "distinct_edges": F.sum(when(is_valid, col("targets"))),
        "self_loops": F.sum("loops"),
        "page_count": count("page"),
        "dangling_pages": count_if(col("out_degree").isNull()),
        "unlinked_pages": count_if(col("in_degree").isNull()),
        "max_in_degree": F.max(when(is_valid, col("in_degree"))),
        "max_out_degree": F.max(when(is_valid, col("out_degree"))),
    }
    return pages.agg(*(metric.alias(name) for name, metric in metrics.items())).fillna(
        0
    )


def degree_distribution(edges: DataFrame) -> DataFrame:
    """Return `page_count` and `tail_share` for each `direction` and `degree`.

    `tail_share` is the fraction of pages with at least that degree.
    """
    by_direction = create_map(lit("in"), "in_degree", lit("out"), "out_degree")
    counts = (
        degrees(edges)
        .select(explode(by_direction).alias("direction", "degree"))
        .groupBy("direction", "degree")
        .agg(count("*").alias("page_count"))
    )
    # These windows are small: m edges allow only about sqrt(2m) distinct degrees.
    window = Window.partitionBy("direction")
    page_total = F.sum("page_count")
    tail_share = page_total.over(window.orderBy(desc("degree"))) / page_total.over(
        window
    )
    return counts.withColumn("tail_share", tail_share)


def compute_page_degrees(adjacency: DataFrame) -> DataFrame:
    """Return `out_degree`, `in_degree`, distinct `linking_pages` and `has_line` for every page."""
    sources = out_degree(adjacency).withColumn("has_line", lit(True))
    targets = (
        counted_edges(to_edges(adjacency))
        .groupBy(col("dst").alias("page"))
        .agg(F.sum("copies").alias("in_degree"), count("*").alias("linking_pages"))
    )
    defaults = {"out_degree": 0, "in_degree": 0, "linking_pages": 0, "has_line": False}
    return (
        sources.join(targets, "page", "full").fillna(defaults).select("page", *defaults)
    )


def estimate_top_targets(edges: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Find the pages targeted by at least a `min_support` fraction of all edges.

    Uses a single pass with a fixed-size sketch. Pages below half of `min_support` are never
    reported. The error in `in_degree` is less than `min_support * edge_count / 4`.
    """
    threshold = 0.75 * min_support
    summary = estimate_frequent_items(
        valid_edges(edges), [col("dst")], int(2 / min_support), int(20 / min_support)
    )
    summary = summary.toDF("edge_count", "top")
    targets = summary.select(inline("top").alias("page", "in_degree"), "edge_count")
    return targets.filter(col("in_degree") >= threshold * col("edge_count"))
