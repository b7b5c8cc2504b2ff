"""Encode page names as 64-bit ids, so that iterations shuffle 8 bytes instead of a URL.

An id is the hash of the name, so it can be computed on each edge without a join. Among billions
of pages a few hashes do collide; only those pages get surrogate ids, which require a join.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    monotonically_increasing_id,
    shiftrightunsigned,
    substring_index,
    when,
    xxhash64,
)

from linkloom.operators.edges import degrees, label_ends
from linkloom.scratch import materialize, materialize_with_metrics


@dataclass(frozen=True)
class IndexedGraph:
    """A graph whose edge endpoints are encoded as page ids.

    `pages` has `id`, `page`, `out_degree` and `in_degree`. `hosted_edges` extends `edges` with the
    `hashed_host` of each endpoint, as `src_host` and `dst_host`. `largest` holds the maximum
    out-degree and in-degree.
    """

    pages: DataFrame
    edges: DataFrame
    hosted_edges: DataFrame
    page_count: int
    edge_count: int
    largest: dict[str, int]


def hashed_id(name: str) -> Column:
    """Return the non-negative hash used as a page's id unless there is a collision."""
    return shiftrightunsigned(xxhash64(name), 1)


def hashed_host(name: str) -> Column:
    """Hash the part of a URL before its path, or the whole name if it has no path."""
    return xxhash64(substring_index(col(name).cast("string"), "/", 3))


def assign_page_ids(edges: DataFrame, pages: DataFrame | None = None) -> IndexedGraph:
    """Assign a unique id to every page.

    `pages` defaults to `degrees(edges)` and may include additional pages or columns.
    """
    if pages is None:
        pages = degrees(edges)
    # Equal names must have equal hashes, even if `src` and `dst` have different types.
    page_type = pages.schema["page"].dataType.simpleString()
    edges = edges.withColumns(
        {endpoint: col(endpoint).cast(page_type) for endpoint in ("src", "dst")}
    )
    row_number = F.row_number().over(Window.partitionBy("id").orderBy("page"))
    unique_id = when(row_number == 1, col("id")).otherwise(
        -1 - monotonically_increasing_id()
    )
    pages, metrics = materialize_with_metrics(
        pages.withColumn("id", hashed_id("page")).withColumn("id", unique_id),
        pages=count("*"),
        edges=F.sum("out_degree"),
        collisions=count_if(col("id") < 0),
        out_degree=F.max("out_degree"),
        in_degree=F.max("in_degree"),
    )

    id_cols = {endpoint: hashed_id(endpoint) for endpoint in ("src", "dst")}
    if metrics["collisions"]:
        surrogate_ids = materialize(pages.filter(col("id") < 0).select("page", "id"))
        edges = label_ends(edges, surrogate_ids, how="left")
        id_cols = {
            endpoint: coalesce(f"{endpoint}_id", hashed)
            for endpoint, hashed in id_cols.items()
        }
    host_cols = {f"{endpoint}_host": hashed_host(endpoint) for endpoint in id_cols}
    edges_with_hosts = edges.withColumns(host_cols | id_cols).drop("src_id", "dst_id")
    edges = edges.withColumns(id_cols).drop("src_id", "dst_id")
    max_degrees = {name: metrics[name] or 0 for name in ("out_degree", "in_degree")}
    return IndexedGraph(
        pages,
        edges,
        edges_with_hosts,
        metrics["pages"],
        metrics["edges"] or 0,
        max_degrees,
    )
