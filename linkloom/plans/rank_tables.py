"""Jobs that run PageRank on an edge table and persist the result as a table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from linkloom.operators.convergence import rank_until_converged
from linkloom.operators.pagerank import rank_edges
from linkloom.operators.variants import rank_by_month
from linkloom.operators.walks import DAMPING, INITIAL_RANK, ITERATIONS
from linkloom.scratch import temporary_tables
from linkloom.sources.folders import fail_if_exists
from linkloom.sources.published import VersionedTable
from linkloom.sources.quarantine import get_quarantine_path, validate_rows
from linkloom.sources.tables import write_table


def rank_table(
    df: DataFrame,
    output: str,
    *,
    src: str = "src",
    dst: str = "dst",
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    initial: float = INITIAL_RANK,
    strict: bool = False,
) -> DataFrame:
    """Run PageRank on the `src` and `dst` columns and write `page` and `rank` to a new directory.

    Rows with a null endpoint are written to `<output>_quarantine`, or fail the job if `strict`.
    """
    fail_if_exists(df.sparkSession, output)
    reject_reason = when(col(src).isNull() | col(dst).isNull(), "null_end")
    valid_rows = validate_rows(
        df, reject_reason, strict=strict, quarantine=get_quarantine_path(output)
    )
    edges = valid_rows.select(col(src).alias("src"), col(dst).alias("dst"))
    with temporary_tables(df.sparkSession):
        return write_table(rank_edges(edges, iterations, damping, initial), output)


def update_converged_ranks(
    edges: DataFrame, saved_ranks: DataFrame, tolerance: float
) -> DataFrame:
    """Run PageRank to convergence on a graph that has grown, warm-starting from `saved_ranks`.

    Returns `page`, `is_new`, `old_rank` and `new_rank`.
    """
    new_ranks = rank_until_converged(
        edges, tolerance, start=saved_ranks
    ).withColumnRenamed("rank", "new_rank")
    old_ranks = saved_ranks.select("page", col("rank").alias("old_rank"))
    is_new = col("old_rank").isNull().alias("is_new")
    return new_ranks.join(old_ranks, "page", "left").select(
        "page", is_new, "old_rank", "new_rank"
    )


class PublishedRanks:
    """The rank table for downstream consumers, with one version per run date."""

    SCHEMA = "page STRING, rank_value DOUBLE, ranked_on DATE, previous_rank DOUBLE, action STRING"

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, self.SCHEMA)

    def create(self, saved_ranks: DataFrame) -> None:
        """Initialize the table from existing rows of `page`, `rank_value` and `ranked_on`."""
        rows = saved_ranks.select("page", "rank_value", "ranked_on")
        audit_columns = {"previous_rank": col("rank_value"), "action": lit("kept")}
        self._table.publish(rows.withColumns(audit_columns), version=0)

    def merge(self, ranks: DataFrame, run_date: date) -> None:
        """Upsert a run's ranks by page, retaining other pages. Repeating a run date is a no-op."""
        version = int(run_date.strftime("%Y%m%d"))
        if version < self._table.latest() and not self._table.has(version):
            raise ValueError(f"A run later than {run_date} is already published")
        in_source = col("run_date").isNotNull()
        in_target = col("action").isNotNull()
        action = (
            when(~in_source, "kept").when(in_target, "updated").otherwise("inserted")
        )
        updates = ranks.select("page", "rank", lit(run_date).alias("run_date"))
        merged = (
            self.read()
            .join(updates, "page", "full")
            .select(
                "page",
                when(in_source, col("rank"))
                .otherwise(col("rank_value"))
                .alias("rank_value"),
                coalesce("run_date", "ranked_on").alias("ranked_on"),
                col("rank_value").alias("previous_rank"),
                action.alias("action"),
            )
        )
        self._table.publish(merged, version)

    def read(self) -> DataFrame:
        """Return each page with its current rank, `previous_rank` and the last run's `action`."""
        return self._table.read()


class MonthlyRanks:
    """A time series of rankings, partitioned by month."""

    SCHEMA = "page STRING, rank DOUBLE, month_start DATE"

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, self.SCHEMA)

    def backfill(self, edges: DataFrame, months: Sequence[date] | None = None) -> None:
        """Compute ranks for `months` (all by default) and overwrite only those partitions."""
        self._table.publish(rank_by_month(edges, months), partition_by="month_start")

    def read(self) -> DataFrame:
        """Return `month_start`, `page` and `rank`. Filtering on the month prunes partitions."""
        return self._table.read_partitions("month_start").select(
            "month_start", "page", "rank"
        )
