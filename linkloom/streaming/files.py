"""Streaming ingestion of adjacency files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from linkloom.sources.adjacency import adjacency_parse_error, parse_adjacency
from linkloom.sources.quarantine import get_rejected_rows
from linkloom.streaming.job import StreamJob

_COUNT_COLUMNS = ("loaded_lines", "malformed_lines", "link_count")


class AdjacencyIngest(StreamJob):
    """Append lines from `read_lines_stream` to `adjacency`, or to `quarantine` if malformed."""

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.adjacency = self.table(
            "adjacency", "file_name STRING, page STRING, links ARRAY<STRING>"
        )
        self.quarantine = self.table(
            "quarantine", "file_name STRING, line STRING, problem STRING"
        )
        self._tally = self.table(
            "tally",
            "file_name STRING, loaded_lines BIGINT, malformed_lines BIGINT, link_count BIGINT",
            _sum_by_file,
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        loaded_df = self.adjacency.commit(parse_adjacency(batch), batch_id)
        malformed_df = self.quarantine.commit(
            get_rejected_rows(batch, adjacency_parse_error()), batch_id
        )
        counts = loaded_df.select("file_name", lit(1), lit(0), size("links")).union(
            malformed_df.select("file_name", lit(0), lit(1), lit(0))
        )
        self._tally.commit(
            _sum_by_file(counts.toDF("file_name", *_COUNT_COLUMNS)), batch_id
        )

    def read(self) -> DataFrame:
        """Return `loaded_lines`, `malformed_lines` and `link_count` for each file."""
        return self._tally.read()


def _sum_by_file(counts: DataFrame) -> DataFrame:
    return counts.groupBy("file_name").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
