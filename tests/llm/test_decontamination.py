import random

import pytest

from linkloom.llm import decontamination
from linkloom.llm.decontamination import find_contamination
from tests.helpers import table
from tests.llm.corpus import (
    collect_by_id,
    collect_and_check,
    make_documents_df,
    grams,
    edge_case_rows,
    plain_words,
    generate_text,
    word_indices_in_spans,
)


def coin_flips(seed, count):
    return " ".join(random.Random(seed).choices(["Heads,", "tails"], k=count))


# Synthetic benchmark covering short and empty texts, and duplicate and null IDs.
BENCHMARK_ITEMS = [
    *enumerate(
        [
            generate_text("item", 30),
            "Three Small Words",
            "ünique",
            "?!",
            None,
            coin_flips(0, 40),
        ]
    ),
    (6, generate_text("item", 12)),
    (6, generate_text("seven", 7)),
    (None, generate_text("unnamed", 10)),
    (7, "echo " * 15),
]
ROWS = [
    *(
        (
            n,
            f"{generate_text(n, n)} {' '.join(generate_text('item', 30).split()[n : n + 10])}",
        )
        for n in range(22)
    ),
    *((n, coin_flips(n, 60)) for n in range(30, 60)),
    (60, "three-SMALL_words, three small"),
    (
        61,
        f"words ünique Ünique {generate_text('seven', 7)} {generate_text('unnamed', 10)}",
    ),
    (62, f"{generate_text(62, 50_000)} {'echo ' * 40}"),
    *edge_case_rows(),
]


@pytest.mark.parametrize("items", [BENCHMARK_ITEMS, []], ids=["odd items", "no items"])
def test_hits_match_brute_force(spark, as_if_large, items):
    ngram_index = {}
    for item_id, text in items:
        words = plain_words(text)
        for ngram in grams(words, min(len(words), 10)) if words else ():
            ngram_index.setdefault(ngram, set()).add(item_id)

    benchmark_df = table(spark, "item_id BIGINT, text STRING", items)
    result_df = find_contamination(
        make_documents_df(spark, ROWS, "item_id", "n_hit", "start"), benchmark_df
    )
    for row in collect_and_check(result_df, ROWS):
        words = plain_words(row["text"])
        hit_positions = set()
        item_ids = set()
        for length in set(map(len, ngram_index)):
            for start, ngram in enumerate(grams(words, length)):
                if ngram in ngram_index:
                    hit_positions.update(range(start, start + length))
                    item_ids |= ngram_index[ngram] - {None}
        assert (row["n_words"], row["n_hit"]) == (len(words), len(hit_positions))
        assert (word_indices_in_spans(row["hit_spans"]), row["item_ids"]) == (
            hit_positions,
            sorted(item_ids),
        )
        assert row["contaminated"] == bool(hit_positions)


def test_template_shared_by_many_items_yields_one_hit_per_ngram(
    spark, as_if_large, monkeypatch
):
    template = generate_text("template", 40)
    hit_counts = []
    items = [
        (f"item{n:03}", f"{template} {generate_text(n, 5, 'de')}") for n in range(200)
    ]
    rows = [(n, f"{generate_text(n, 5, 'es')} {template}") for n in range(20)]
    rows.append((20, " ".join(items[7][1].split()[-10:])))
    original_merge_spans = decontamination.merge_spans

    def merge_spans_spy(hits_df, *args):
        hit_counts.append(hits_df.count())
        return original_merge_spans(hits_df, *args)

    monkeypatch.setattr(decontamination, "merge_spans", merge_spans_spy)
    benchmark_df = table(spark, "item_id STRING, text STRING", items)
    rows_by_id = collect_by_id(
        find_contamination(make_documents_df(spark, rows), benchmark_df), rows
    )
    actual = [(rows_by_id[n]["n_hit"], rows_by_id[n]["item_ids"]) for n in range(21)]
    assert actual == [(40, [item_id for item_id, _ in items])] * 20 + [
        (10, ["item007"])
    ]
    assert hit_counts == [20 * 31 + 1]
