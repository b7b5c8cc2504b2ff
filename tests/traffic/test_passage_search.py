import random

from linkloom.llm import passage_search
from linkloom.llm.likeness import SpanMatcher
from linkloom.llm.tasks import keyed_texts
from tests.helpers import collect_rows, table
from tests.traffic.web import collect_with_shuffle_bytes


def test_source_is_not_shuffled_once_per_target(spark):
    rng = random.Random(1)
    token_lists = [[rng.getrandbits(63) for _ in range(100)] for _ in range(100)]
    sources = table(
        spark,
        "source_id BIGINT, source_hash BIGINT, source BIGINT, source_tokens ARRAY<BIGINT>",
        [(n, 0, n, tokens) for n, tokens in enumerate(token_lists)],
    )
    target_ids = range(100, 100 + 40 * spark.sparkContext.defaultParallelism)
    target_spans = [
        (n, 0, 0, token_lists[n % 100], list(range(104)), n) for n in target_ids
    ]
    targets = table(spark, f"{passage_search._STRETCH}, target BIGINT", target_spans)
    pairs = targets.select("target").crossJoin(sources.select("source"))

    def compare_pairs():
        matches_df = passage_search._compare(
            pairs, targets, sources, SpanMatcher(5, 46, 0.8)
        )
        return matches_df.select("doc_id", "source_id", "start", "end")

    rows, shuffle_bytes = collect_with_shuffle_bytes(spark, compare_pairs)
    assert sorted(rows) == [(n, n % 100, 0, 104) for n in target_ids]
    assert shuffle_bytes / (len(token_lists) * len(target_ids)) < 300


def test_one_shingle_tag_list_per_document_regardless_of_bucket_count(
    spark, monkeypatch
):
    monkeypatch.setattr(passage_search, "_BUCKET_BYTES", 500)
    # Synthetic texts: each occurs twice, except for the last.
    rows = [
        (n, " ".join(f"w{n // 2}x{word}" for word in range(104))) for n in range(21)
    ]
    texts = keyed_texts(table(spark, "doc_id BIGINT, text STRING", rows))
    tagged_docs = collect_rows(
        passage_search._shared_shingle_tags(texts, SpanMatcher(5, 46, 0.8))
    )
    assert sorted((n, len(tags)) for n, tags in tagged_docs) == [
        (n, 100) for n in range(20)
    ]
