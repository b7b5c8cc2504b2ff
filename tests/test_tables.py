"""Published tables stay readable and writes stay idempotent, wherever a job fails."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, input_file_name, spark_partition_id

from linkloom.plans.encoded_graph import EncodedGraph
from linkloom.plans.rank_tables import MonthlyRanks, PublishedRanks
from linkloom.plans.recrawl import CrawlTable, rerank
from linkloom.queries import ranking
from linkloom.sources import published
from linkloom.sources.published import IncrementalTable
from tests.helpers import (
    adjacency_table,
    collect_by_page,
    edge_table,
    get_file_mtimes,
    read_part_lines,
    collect_rows,
    table,
)

FETCHES_SCHEMA = "fetch_id BIGINT, page STRING, outcome STRING, links ARRAY<STRING>, fetched_at TIMESTAMP"


def utc_datetime(month: int, day: int = 1) -> datetime:
    return datetime(2025, month, day, tzinfo=UTC)


def inject_task_failure(df):
    """Return the DataFrame with a filter that fails its tasks at execution time."""
    return df.repartition(2).filter(
        assert_true(spark_partition_id() < 0, "stopped").isNull()
    )


def test_rank_merge_is_atomic_and_idempotent(spark, tmp_path):
    ranks = PublishedRanks(spark, str(tmp_path))
    previous_date = date(2024, 1, 1)
    run_date = date(2025, 4, 6)
    existing_rows = [("kept", None, previous_date), ("both", 2.0, previous_date)]
    ranks.create(
        table(spark, "page STRING, rank_value DOUBLE, ranked_on DATE", existing_rows)
    )
    updates_df = table(spark, "page STRING, rank DOUBLE", [("both", 3.0), ("new", 1.0)])

    with pytest.raises(Exception, match="stopped"):
        ranks.merge(inject_task_failure(updates_df), run_date)
    assert collect_by_page(ranks.read(), "rank_value") == {"kept": None, "both": 2.0}

    ranks.merge(updates_df, run_date)
    mtimes_before = get_file_mtimes(tmp_path)
    ranks.merge(updates_df, run_date)
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert sorted(collect_rows(ranks.read())) == [
        ("both", 3.0, run_date, 2.0, "updated"),
        ("kept", None, previous_date, None, "kept"),
        ("new", 1.0, run_date, None, "inserted"),
    ]
    with pytest.raises(ValueError):
        ranks.merge(updates_df, date(2025, 4, 5))


def test_crawl_merge_is_order_independent_and_idempotent(spark, tmp_path):
    crawl = CrawlTable(spark, str(tmp_path))
    crawl.create(adjacency_table(spark, ["a\tb", "b\ta", "c\ta"]))
    newer_fetches = [
        (1, "a", "gone", None, utc_datetime(2)),
        (2, "b", "ok", ["c", None], utc_datetime(2)),
    ]
    older_fetches = [
        (3, "a", "ok", ["x"], utc_datetime(1)),
        (4, "d", "ok", [], utc_datetime(1)),
        (5, "c", "error", [], utc_datetime(1)),
    ]

    with pytest.raises(Exception, match="stopped"):
        crawl.merge(inject_task_failure(table(spark, FETCHES_SCHEMA, newer_fetches)))
    assert crawl.read().count() == 3
    for fetches in (newer_fetches, older_fetches, newer_fetches):
        crawl.merge(table(spark, FETCHES_SCHEMA, fetches))
    assert sorted(collect_rows(crawl.read())) == [
        ("b", ["c"], 2),
        ("c", ["a"], None),
        ("d", [], 4),
    ]


def test_rerank_report_quarantines_unwritable_page_names(spark, tmp_path):
    crawl = CrawlTable(spark, str(tmp_path / "crawl"))
    crawl.create(adjacency_table(spark, ["a\told"]))
    fetches = table(
        spark, FETCHES_SCHEMA, [(1, "a", "ok", ["b", "two\nlines"], utc_datetime(1))]
    )

    ranks = rerank(crawl, fetches, str(tmp_path / "report"))
    assert collect_by_page(ranks).keys() == {"a", "b", "two\nlines"}
    assert read_part_lines(tmp_path / "report") == [
        "(b,0.2137500000)",
        "(a,0.1500000000)",
    ]
    quarantined_df = spark.read.parquet(str(tmp_path / "report_quarantine"))
    assert collect_by_page(quarantined_df, "problem") == {
        "two\nlines": "unwritable_name"
    }


def test_rank_history_is_partitioned_by_iteration(spark, small_dir):
    iteration_df = ranking.rank_history(spark, small_dir).filter("iteration = 3")
    files = collect_rows(iteration_df.select(input_file_name()).distinct())
    assert files and all("/iteration=3/" in name for (name,) in files)


def test_backfilling_one_month_preserves_other_months(spark, tmp_path):
    schema = "src STRING, dst STRING, seen_at TIMESTAMP"
    edges = [
        ("a", "b", utc_datetime(1, 31).replace(hour=23)),
        ("b", "c", utc_datetime(3)),
    ]
    monthly_ranks = MonthlyRanks(spark, str(tmp_path))
    monthly_ranks.backfill(table(spark, schema, edges))
    monthly_ranks.backfill(
        table(spark, schema, [*edges, ("late", "a", utc_datetime(1))]),
        [date(2025, 1, 1)],
    )
    pages = sorted(
        (row.month_start.month, row.page) for row in monthly_ranks.read().collect()
    )
    assert pages == [(1, "a"), (1, "b"), (1, "late"), (3, "a"), (3, "b"), (3, "c")]


def test_batches_apply_exactly_once_across_failures_retries_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(published, "BATCHES_PER_COMPACTION", 2)
    schema = "page STRING, n BIGINT"
    counts = IncrementalTable(
        spark,
        str(tmp_path),
        schema,
        lambda df: df.groupBy("page").agg(F.sum("n").alias("n")),
    )
    for batch_id in (0, 1, 1):
        counts.commit(table(spark, schema, [("a", 10**batch_id)]), batch_id)

    uncommitted_writer = table(spark, schema, [("a", 5000)]).write
    uncommitted_writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(str(tmp_path / "batches" / "v0000000002"))
    assert collect_rows(counts.read()) == [("a", 11)]
    counts.commit(table(spark, schema, [("a", 100)]), 2)
    assert collect_rows(counts.read()) == [("a", 111)]
    assert not any("batches/v0000000000" in path for path in counts.read().inputFiles())


def test_compaction_limits_directories_read_for_appended_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(published, "BATCHES_PER_COMPACTION", 3)
    log = IncrementalTable(spark, str(tmp_path), "id BIGINT", cluster_by="id")
    dir_counts = []
    for batch_id in range(31):
        log.commit(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
        dir_counts.append(
            len({path.rpartition("/")[0] for path in log.read().inputFiles()})
        )
    assert (max(dir_counts), dir_counts[26], dir_counts[30]) == (6, 1, 3)
    assert sorted(collect_rows(log.read())) == [(n,) for n in range(31)]
    with pytest.raises(ValueError, match="cannot come before"):
        log.commit(spark.range(1), 40)


def test_page_ids_are_stable_across_incremental_failed_and_retried_loads(
    spark, tmp_path, monkeypatch
):
    graph = EncodedGraph(spark, str(tmp_path))
    second_batch = edge_table(spark, [("m", "a"), ("m", "z")])
    graph.load(edge_table(spark, [("z", "m"), ("m", "z")]), 1)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("linkloom.plans.encoded_graph.label_ends", lambda *_: 1 / 0)
        graph.load(second_batch, 2)
    with pytest.raises(ValueError, match="unfinished"):
        graph.load(second_batch, 3)
    graph.load(second_batch, 2)

    mtimes_before = get_file_mtimes(tmp_path)
    graph.load(second_batch, 1)
    graph.load(second_batch, 2)
    assert get_file_mtimes(tmp_path) == mtimes_before
    expected = [(0, 1, "m", "z", 2), (0, 2, "m", "a", 1), (1, 0, "z", "m", 1)]
    assert sorted(collect_rows(graph.named_links())) == expected
