"""Cleaning, counting and labelling edge tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from linkloom.operators.ordering import with_previous
from linkloom.operators.skew import HotKeys, find_hot_keys, skew_lookup_join


def has_both_endpoints() -> Column:
    """Return a predicate that is true when both `src` and `dst` are non-null."""
    return col("src").isNotNull() & col("dst").isNotNull()


def valid_edges(df: DataFrame) -> DataFrame:
    """Drop rows with a null endpoint."""
    return df.filter(has_both_endpoints())


def counted_edges(edges: DataFrame) -> DataFrame:
    """Return one row per `src` and `dst`, with its occurrence count in `copies`."""
    return valid_edges(edges).groupBy("src", "dst").agg(count("*").alias("copies"))


def drop_self_loops(edges: DataFrame) -> DataFrame:
    """Keep only edges between two different pages."""
    return edges.filter(col("src") != col("dst"))


def distinct_links(edges: DataFrame) -> DataFrame:
    """Return the simple graph: `src` and `dst` without duplicates or self-loops."""
    return drop_self_loops(edges).select("src", "dst").distinct()


def reverse(edges: DataFrame) -> DataFrame:
    """Swap `src` and `dst` on every edge."""
    return edges.withColumns({"src": col("dst"), "dst": col("src")})


def both_directions(edges: DataFrame) -> DataFrame:
    """Return every edge and its reverse in a single scan."""
    other_cols = [name for name in edges.columns if name not in ("src", "dst")]
    reversed_edge = struct(col("dst").alias("src"), col("src").alias("dst"))
    return edges.select(inline(array(struct("src", "dst"), reversed_edge)), *other_cols)


def neighbour_pairs(edges: DataFrame) -> DataFrame:
    """Return the undirected simple graph, with each pair of adjacent pages in both directions."""
    return distinct_links(both_directions(edges.select("src", "dst")))


def degrees(edges: DataFrame) -> DataFrame:
    """Return `page`, `out_degree` and `in_degree` for every endpoint."""
    endpoints = valid_edges(edges).select(
        posexplode(array("src", "dst")).alias("end", "page")
    )
    return endpoints.groupBy("page").agg(
        count_if(col("end") == 0).alias("out_degree"),
        count_if(col("end") == 1).alias("in_degree"),
    )


def target_sets(links: DataFrame) -> DataFrame:
    """Fingerprint each `src`'s target `set` by `size` and a 128-bit digest. Links must be distinct."""
    digests = [bit_xor(xxhash64(lit(seed), "dst")) for seed in (1, 2)]
    return links.groupBy("src").agg(
        struct(count("*").alias("size"), *digests).alias("set")
    )


def label_ends(
    edges: DataFrame, pages: DataFrame, how: str = "inner", hot: HotKeys | None = None
) -> DataFrame:
    """Join `pages`, which must have one row per `page`, to both endpoints as `src_*` and `dst_*`."""
    if hot is None:
        hot = find_hot_keys(edges, "src", "dst")
    for endpoint in ("src", "dst"):
        col_names = [
            endpoint if name == "page" else f"{endpoint}_{name}"
            for name in pages.columns
        ]
        edges = skew_lookup_join(edges, pages.toDF(*col_names), endpoint, how, hot)
    return edges


def sequence_edges(
    df: DataFrame, sequence_col: str, order_col: str, item_col: str
) -> DataFrame:
    """Link each item to the next in its sequence, ordered by `order_col` and then by `item_col`.

    Returns `src`, `dst` and `copies`. Rows with a null `order_col` or `item_col` are ignored.
    """
    df = df.select(sequence_col, order_col, col(item_col).alias("dst")).dropna(
        subset=[order_col, "dst"]
    )
    # Duplicate rows sort consecutively, so n of them yield one incoming edge and n - 1 self-loops.
    transitions = with_previous(
        df.groupBy(sequence_col, order_col, "dst").agg(count("*").alias("repeats")),
        sequence_col,
        [order_col, "dst"],
        col("dst"),
        "src",
        find_hot_keys(df, sequence_col),
    )
    incoming_edge = struct("src", lit(1).cast("bigint").alias("copies"))
    self_loop = struct(col("dst").alias("src"), (col("repeats") - 1).alias("copies"))
    edges = transitions.select("dst", inline(array(incoming_edge, self_loop)))
    return valid_edges(edges).filter(col("copies") > 0).select("src", "dst", "copies")
