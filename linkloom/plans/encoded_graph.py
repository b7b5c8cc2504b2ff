"""An incrementally loaded graph, dictionary-encoded with stable, compact integer page ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from linkloom.functions.times import utc_month
from linkloom.operators.edges import counted_edges, label_ends, valid_edges
from linkloom.operators.ordering import with_position
from linkloom.operators.page_ids import assign_page_ids
from linkloom.operators.skew import find_hot_keys
from linkloom.scratch import materialize, temporary_tables
from linkloom.sources.published import VersionedTable


class EncodedGraph:
    """A page dictionary and an id-encoded link table, both appended to by versioned loads.

    Ids are contiguous from 0, as required by tools that index arrays by page. Loads are idempotent
    and safe to interrupt: pages are published before links, and each only once per version.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._pages = VersionedTable(spark, f"{path}/pages", "page STRING, id BIGINT")
        self._links = VersionedTable(
            spark, f"{path}/links", "src_id BIGINT, dst_id BIGINT, copies BIGINT"
        )

    def load(self, edges: DataFrame, version: int) -> None:
        """Append edges, assigning new pages the next ids in name order. Versions must increase."""
        if self._links.has(version):
            return
        latest_version = self._pages.latest()
        if version != latest_version and (
            version < latest_version or latest_version != self._links.latest()
        ):
            raise ValueError(
                f"Load {version} cannot follow the later or unfinished load {latest_version}"
            )
        with temporary_tables(edges.sparkSession):
            # Only pages are joined by name. Links are shuffled using temporary ids.
            graph = assign_page_ids(valid_edges(edges).select("src", "dst"))
            temp_ids = graph.pages.select("page", col("id").alias("passing"))
            if version != latest_version:
                existing_pages = self.pages()
                new_pages = with_position(
                    temp_ids.select("page").join(existing_pages, "page", "anti"),
                    ["page"],
                )
                next_id = (col("position") - 1 + existing_pages.count()).alias("id")
                self._pages.publish(new_pages.select("page", next_id), version)
            id_mapping = materialize(
                temp_ids.join(self.pages(), "page")
                .select("passing", "id")
                .toDF("page", "id")
            )
            hot_keys = find_hot_keys(graph.edges, "src", "dst")
            encoded = label_ends(
                counted_edges(graph.edges), id_mapping, "inner", hot_keys
            )
            self._links.publish(encoded.select("src_id", "dst_id", "copies"), version)

    def load_by_month(self, edges: DataFrame) -> None:
        """Load edges in one batch per UTC month of `received_at`, oldest first."""
        month = utc_month(col("received_at"))
        # Safe to collect: the number of distinct months is bounded regardless of the edge count.
        for month_start in sorted(
            valid_edges(edges).agg(collect_set(month)).first()[0]
        ):
            self.load(
                edges.filter(month == month_start),
                100 * month_start.year + month_start.month,
            )

    def pages(self) -> DataFrame:
        """Return the page dictionary: `page` and `id`."""
        return self._pages.read_versions(self._pages.versions())

    def links(self) -> DataFrame:
        """Return `src_id`, `dst_id` and `copies`, with one row per page pair per load."""
        return self._links.read_versions(self._links.versions())

    def named_links(self) -> DataFrame:
        """Return `src_id`, `dst_id`, decoded `src` and `dst`, and `copies` summed across loads."""
        links = self.links().toDF("src", "dst", "copies")
        totals = links.groupBy("src", "dst").agg(F.sum("copies").alias("copies"))
        hot_keys = find_hot_keys(links, "src", "dst")
        decoded = label_ends(totals, self.pages().toDF("name", "page"), hot=hot_keys)
        decoded = decoded.select("src", "dst", "src_name", "dst_name", "copies")
        return decoded.toDF("src_id", "dst_id", "src", "dst", "copies")
