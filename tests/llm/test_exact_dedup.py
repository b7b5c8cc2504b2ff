import zlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import length

from linkloom.llm.exact_dedup import mark_exact_duplicates, merge_runs
from tests.helpers import get_executed_plan, collect_rows
from tests.llm.corpus import (
    collect_and_check,
    make_documents_df,
    ascii_lower,
    edge_case_rows,
)

ROWS = [
    *enumerate(
        ["Hello", "hELLO", "hello ", "Ärger", "ärger", "ÄRGER", "plumless", "buckeroo"]
    ),
    (8, "PLUMLESS"),
    (None, "hello"),
    *((100 + i, "a third of all rows") for i in range(12)),
    *edge_case_rows(),
]


def check_groups(marked_df, select_id):
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[ascii_lower(text)].append(doc_id)
    for row in collect_and_check(marked_df, ROWS):
        ids = groups[ascii_lower(row["text"])]
        keep_id = select_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        assert (row["keep_id"], row["group_size"]) == (keep_id, len(ids))
        assert row["kept"] == (row["doc_id"] == keep_id)


@pytest.mark.parametrize(("keep", "best"), [("smallest", min), ("largest", max)])
def test_duplicate_groups_match_brute_force(spark, as_if_large, keep, best):
    documents_df = make_documents_df(
        spark, ROWS, "digest", "run", "kept", "witness"
    ).repartition(7)
    check_groups(mark_exact_duplicates(documents_df, keep=keep, fan_in=2), best)


def test_digest_and_checksum_collisions_do_not_merge_distinct_texts(spark):
    assert zlib.crc32(b"plumless") == zlib.crc32(b"buckeroo")
    marked_df = mark_exact_duplicates(
        make_documents_df(spark, ROWS), digest=lambda text: length(text) % 2
    )
    check_groups(marked_df, min)


def test_merge_runs_uses_sort_aggregation_in_logarithmic_rounds(spark):
    entries_df = spark.range(64).selectExpr(
        "id AS run",
        "id % 2 AS digest",
        "0 AS witness",
        "struct(id) AS best",
        "1 AS group_size",
    )
    merged_df = merge_runs(entries_df, run_count=64, fan_in=4)
    plan = get_executed_plan(merged_df)
    assert plan.count("Exchange hashpartitioning") == 3
    assert "SortAggregate" in plan and "HashAggregate" not in plan
    assert sorted(collect_rows(merged_df.select("best.id", "group_size"))) == [
        (0, 32),
        (1, 32),
    ]
