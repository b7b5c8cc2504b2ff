"""Streaming jobs recover from a mid-batch failure without losing or double-counting rows."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from linkloom.operators.walks import PageRankRunner
from linkloom.queries import inputs, streams_sql
from linkloom.sources.published import IncrementalTable
from linkloom.sources.tables import SCHEMAS, load_table
from linkloom.streaming.fetches import CurrentLinks, LinkChanges
from linkloom.streaming.files import AdjacencyIngest
from linkloom.streaming.links import HourlySiteLinks, InDegrees, LinkBursts, RankRefresh
from linkloom.streaming.replay import replay_files, replay_rows
from tests.comparison import assert_matches_sql
from tests.helpers import collect_by_page, collect_rows, table
from tests.odd_tables import START

JOBS = {
    AdjacencyIngest: ("adjacency_lines", streams_sql.STREAM_INGEST_ADJACENCY),
    CurrentLinks: ("page_fetches", streams_sql.STREAM_CURRENT_LINKS),
    LinkChanges: ("page_fetches", streams_sql.STREAM_LINK_CHANGES),
    InDegrees: ("link_edges", streams_sql.STREAM_IN_DEGREE),
    HourlySiteLinks: ("link_edges", streams_sql.STREAM_HOURLY_SITE_LINKS),
    LinkBursts: ("link_edges", streams_sql.STREAM_LINK_BURSTS),
    RankRefresh: ("link_edges", streams_sql.STREAM_RANK_REFRESH),
}


def make_edge_event(src, dst, seen_hour, received_hour):
    seen_at = None if seen_hour is None else START + timedelta(hours=seen_hour)
    return src, dst, 1.0, False, seen_at, START + timedelta(hours=received_hour)


@pytest.mark.parametrize("job_class", JOBS)
def test_recovers_from_failure_in_second_batch(
    spark, odd_dir, tmp_path, monkeypatch, job_class
):
    source, sql = JOBS[job_class]
    extra_args = (
        [inputs.catalog(spark, odd_dir)] if job_class is HourlySiteLinks else []
    )
    job = job_class(spark, str(tmp_path / "job"), *extra_args)
    original_commit = IncrementalTable.commit
    original_start = job.start
    failures = []

    def commit_then_fail(self, changes, batch_id):
        result = original_commit(self, changes, batch_id)
        if batch_id == 1 and not failures:
            raise InterruptedError
        return result

    def start_with_retry(stream):
        query = original_start(stream)
        try:
            query.awaitTermination()
        except StreamingQueryException as exc:
            failures.append(exc)
            return original_start(stream)
        return query

    monkeypatch.setattr(IncrementalTable, "commit", commit_then_fail)
    monkeypatch.setattr(job, "start", start_with_retry)
    replay = replay_files if job_class is AdjacencyIngest else replay_rows
    replay(load_table(spark, odd_dir, source), job, str(tmp_path / "inbox"), batches=2)
    assert len(failures) == 1
    assert_matches_sql(job.read(), sql, odd_dir)


def test_state_is_preserved_when_committed_batch_is_replayed(
    spark, tmp_path, monkeypatch
):
    job = InDegrees(spark, str(tmp_path / "job"))
    input_dir = str(tmp_path / "inbox")
    events_df = table(spark, SCHEMAS["link_edges"], [make_edge_event("a", "b", 0, 0)])
    events_df.write.parquet(input_dir)
    stream = spark.readStream.schema(events_df.schema).parquet(input_dir)
    original_apply = job.apply

    def apply_then_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job, "apply", apply_then_fail)
        job.start(stream).awaitTermination()
    events_df.write.mode("append").parquet(input_dir)
    job.start(stream).awaitTermination()
    assert collect_rows(job.read().drop("last_seen_at")) == [("b", 2, 1)]


@pytest.mark.parametrize(("horizon", "left"), [(None, []), ("2 days", [("t", 10, 0)])])
def test_late_events_retract_alert_unless_day_is_finalized(
    spark, tmp_path, horizon, left
):
    job = LinkBursts(spark, str(tmp_path / "job"), horizon=horizon)
    input_dir = str(tmp_path / "inbox")

    def ingest_and_collect_alerts(events):
        events_df = table(spark, SCHEMAS["link_edges"], events)
        events_df.write.mode("append").parquet(input_dir)
        job.start(
            spark.readStream.schema(events_df.schema).parquet(input_dir)
        ).awaitTermination()
        return collect_rows(job.read().drop("seen_on"))

    burst = [make_edge_event(f"s{n}", "t", 30, 30) for n in range(10)]
    assert ingest_and_collect_alerts([*burst, make_edge_event("a", "b", 98, 98)]) == [
        ("t", 10, 0)
    ]
    assert (
        ingest_and_collect_alerts(
            [make_edge_event(f"s{n}", "t", 23, 99) for n in range(3)]
        )
        == left
    )


def test_running_stream_publishes_ranks_without_changing_spark_conf(
    spark, tmp_path, monkeypatch
):
    confs = [spark.conf.getAll]
    run = PageRankRunner.run
    monkeypatch.setattr(
        PageRankRunner,
        "run",
        lambda *args: confs.append(spark.conf.getAll) or run(*args),
    )
    job = RankRefresh(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    stream = spark.readStream.schema(SCHEMAS["link_edges"]).parquet(str(input_dir))
    query = job.start(stream, every="100 milliseconds")
    try:
        for dst, expected in (
            ("b", {"b": 0.2775}),
            ("c", {"b": 0.21375, "c": 0.21375}),
        ):
            events_df = table(
                spark, SCHEMAS["link_edges"], [make_edge_event("a", dst, 0, 0)]
            )
            events_df.write.mode("append").parquet(str(input_dir))
            query.processAllAvailable()
            assert collect_by_page(job.read()) == pytest.approx({"a": 0.15, **expected})
    finally:
        query.stop()
    assert confs == [spark.conf.getAll] * 3


def test_late_and_undated_events_are_quarantined(spark, tmp_path):
    catalog = table(spark, "page STRING, site STRING", [("t", "home")])
    job = HourlySiteLinks(spark, str(tmp_path / "job"), catalog)
    events = [
        make_edge_event("clock ahead", "t", 5000, 0),
        make_edge_event("just in time", "t", 1, 25),
        make_edge_event("late", "t", 1, 25.001),
        make_edge_event("undated", "t", None, 26),
    ]
    replay_rows(
        table(spark, SCHEMAS["link_edges"], events), job, str(tmp_path / "inbox"), 4
    )
    assert collect_rows(job.read().drop("hour_start")) == [("home", 1, 0)] * 2
    quarantined_df = job.set_aside.read().select("src", "problem")
    assert sorted(collect_rows(quarantined_df)) == [
        ("late", "late"),
        ("undated", "undated"),
    ]
