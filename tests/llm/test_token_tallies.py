"""Tests for counting tokens shared between text segments. All tokens and texts are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest

from linkloom import scratch
from linkloom.llm import arrays, passage_search, passages, token_tallies
from linkloom.llm.likeness import SpanMatcher
from linkloom.llm.tasks import keyed_texts
from linkloom.session import session_settings
from tests.helpers import collect_rows, table


def test_search_does_not_write_a_row_per_shared_shingle(spark, monkeypatch):
    texts = [[f"w{n}x{index}" for index in range(1000)] for n in range(20)]
    texts += [[*words[:500], "changed", *words[501:]] for words in texts]
    docs_df = table(
        spark, "doc_id BIGINT, text STRING", enumerate(map(" ".join, texts))
    )
    original_write, row_counts = scratch._write, []

    def write_and_count(*args):
        written_df = original_write(*args)
        row_counts.append(written_df.count())
        return written_df

    monkeypatch.setattr(scratch, "_write", write_and_count)
    matches_df = table(spark, passages._MATCH, [])
    result_df = passage_search.remaining_passages(
        keyed_texts(docs_df), matches_df, SpanMatcher(5, 46, 0.8)
    )
    spans = collect_rows(result_df.select("doc_id", "source_id", "start", "end"))
    assert sorted(spans) == [(20 + n, n, 0, 1000) for n in range(20)]
    assert sum(row_counts) < 25 * len(texts)


def test_counts_rare_and_frequent_tokens_exactly(spark, monkeypatch, as_if_large):
    rng = random.Random(1)

    def make_segment(index):
        # 0 is the sentinel for an unshared shingle; -1 occurs in every segment.
        tokens = [
            0,
            -1,
            *rng.choices(range(50, 70), k=4),
            *rng.choices(range(99, 500), k=5),
        ]
        return rng.randrange(-40, 40), rng.getrandbits(63) - index * 2**55, tokens

    sources = [make_segment(index) for index in range(120)]
    targets = sources[:30] + [make_segment(index) for index in range(60)]
    expected_targets = {}
    expected_sources = {}
    votes = {}
    for token in {token for *_, tokens in targets for token in tokens} - {0}:
        source_hits = sorted(
            (n, source) for n, source, tokens in sources if token in tokens
        )
        target_hits = [(n, target) for n, target, tokens in targets if token in tokens]
        for target in (
            target for n, target in target_hits if source_hits and source_hits[0][0] < n
        ):
            counts, first_sources = expected_targets.setdefault(target, ({}, set()))
            counts[token] = len(source_hits)
            first_sources.add(source_hits[0][1])
        for rank, (n, source) in enumerate(source_hits):
            is_frequent = (
                len(source_hits) > 16 and source_hits[0][0] < max(target_hits)[0]
            )
            if is_frequent or (rank and n < max(target_hits)[0]):
                expected_sources.setdefault(source, {})[token] = len(source_hits)
            if is_frequent and rank:
                votes.setdefault(source, Counter())[source_hits[0][1]] += 1

    monkeypatch.setattr(token_tallies, "_STRETCHES_PER_SLICE", 8)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "30"}
    ):
        schema = "{} BIGINT, {} BIGINT, {} ARRAY<BIGINT>"
        target_counts_df, source_counts_df = token_tallies.count_token_sources(
            table(spark, schema.format("doc_id", "target", "tokens"), targets).coalesce(
                1
            ),
            table(
                spark, schema.format("source_id", "source", "source_tokens"), sources
            ).coalesce(1),
            buckets=5,
        )
    actual = {
        n: (dict(zip(*lists)), set(first_sources))
        for n, *lists, first_sources in collect_rows(target_counts_df)
    }
    assert actual == expected_targets
    assert {
        n: dict(zip(*lists)) for n, *lists, _ in collect_rows(source_counts_df)
    } == expected_sources
    originals = {
        source: max(sorted(counter), key=counter.get)
        for source, counter in votes.items()
    }
    assert (
        dict(collect_rows(source_counts_df.select("source", "original").dropna()))
        == originals
    )


@pytest.mark.parametrize("size", [0, 1, 40, 3000])
@pytest.mark.parametrize("step", [2**40 + 9, pow(int(arrays.GOLDEN_GAMMA), -1, 2**64)])
def test_integer_lookup_and_grouping_handle_hash_collisions(size, step):
    numbers = np.random.default_rng(size).integers(0, size + 5, 2 * size + 5, np.uint64)
    keys, probes = np.split(numbers * np.uint64(step), [size])
    indices_by_key = {}
    for index, key in enumerate(keys):
        indices_by_key.setdefault(key, []).append(index)
    assert arrays.lookup_indices(probes, keys).tolist() == [
        indices_by_key.get(key, [-1])[0] for key in probes
    ]
    order = arrays.duplicate_indices(keys)
    groups = np.split(order, np.flatnonzero(arrays.run_start_mask(keys[order])))[1:]
    assert sorted(map(list, groups)) == [
        group for group in indices_by_key.values() if len(group) > 1
    ]


def test_batched_masks_match_per_mask_results():
    rng = np.random.default_rng(2)
    matcher = SpanMatcher(2, 6, 0.8)
    for _ in range(300):
        tokens = rng.integers(0, rng.choice([5, 50]), 30)
        masks, uncovered = tokens % 5 >= np.arange(4)[:, None], rng.integers(0, 31, 1)
        for find_segments, args in (
            (matcher.stretches, []),
            (matcher.useful, [uncovered]),
        ):
            expected = [
                (30 * row + start, 30 * row + end)
                for row, mask in enumerate(masks)
                for start, end in find_segments(tokens, mask, *args)
            ]
            assert list(find_segments(tokens, masks, *args)) == expected
