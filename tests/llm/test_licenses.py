import random

from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm.license_notices import NOTICES, PHRASES
from linkloom.llm.licenses import scan_licenses
from linkloom.llm.suffix_automaton import SuffixAutomaton
from tests.helpers import get_executed_plan
from tests.llm.corpus import (
    collect_by_id,
    collect_and_check,
    make_documents_df,
    grams,
    edge_case_rows,
    plain_words,
    generate_text,
)

TOKENS = st.lists(st.sampled_from("abc"), max_size=15)


@given(st.lists(TOKENS, max_size=4), TOKENS, st.integers(1, 3))
@settings(deadline=None, max_examples=300)
def test_suffix_automaton_finds_all_maximal_matches(templates, text, min_length):
    expected = []
    for template_id, template in enumerate(templates):
        for i, j in ((i, j) for i in range(len(text)) for j in range(len(template))):
            is_match = [a == b for a, b in zip(text[i:], template[j:])] + [False]
            if is_match.index(False) >= min_length and not (
                i and j and text[i - 1] == template[j - 1]
            ):
                expected.append((template_id, i, j, is_match.index(False)))
    assert (
        sorted(SuffixAutomaton(templates).maximal_matches(text, min_length)) == expected
    )


def test_mentions_list_every_phrase_occurrence(spark):
    fragments = [
        "GNU general",
        "public",
        "License",
        "apache",
        "CC",
        "-by",
        "mit",
        "the",
        "é",
        "under",
    ]
    rows = [
        (n, " ".join(random.Random(n).choices(fragments, k=n))) for n in range(150)
    ] + edge_case_rows()
    rows.append((200, f"{generate_text(1, 50_000)} MIT\nlicense"))
    result_df = scan_licenses(make_documents_df(spark, rows, "score", "labels"))
    assert "Exchange" not in get_executed_plan(result_df)
    for row in collect_and_check(result_df, rows):
        words = plain_words(row["text"])
        expected = sorted(
            (start, label)
            for label, phrase in PHRASES
            for start, ngram in enumerate(grams(words, len(phrase.split())))
            if list(ngram) == plain_words(phrase)
        )
        assert [tuple(mention.values()) for mention in row["mentions"]] == expected
        assert {label for _, label in expected} <= set(row["labels"])
        assert row["n_words"] == len(words) and 0 <= row["score"] <= bool(words)


def test_distinguishes_similar_license_notices(spark):
    rows = [
        (n, f"{generate_text(n, 20)} {text} {generate_text(-n, 20)}")
        for n, (_, text) in enumerate(NOTICES)
    ]
    for doc_id, row in collect_by_id(
        scan_licenses(make_documents_df(spark, rows)), rows
    ).items():
        notices = [(notice["start"], notice["label"]) for notice in row["notices"]]
        assert (notices, row["score"]) == ([(20, NOTICES[doc_id][0])], 1.0)


def test_chains_in_order_matches_across_small_gaps(spark):
    first, second, third = (generate_text(seed, 10) for seed in "abc")
    rows = [
        (1, f"{first} our own words {second} {third}"),
        (2, f"{third} {second} {first}"),
        (3, f"{first} {generate_text(1, 40)} {second} {generate_text(2, 40)} {third}"),
    ]
    templates = [("own", f"{first} HOLDER {second} YEAR {third}")]
    rows_by_id = collect_by_id(
        scan_licenses(make_documents_df(spark, rows), notices=templates), rows
    )
    (notice,) = rows_by_id[1]["notices"]
    assert [tuple(span.values()) for span in notice["covered"]] == [
        (0, 10),
        (11, 21),
        (22, 32),
    ]
    assert (notice["end"], rows_by_id[1]["score"], rows_by_id[1]["labels"]) == (
        33,
        30 / 32,
        ["own"],
    )
    assert [(rows_by_id[n]["score"], rows_by_id[n]["labels"]) for n in (2, 3)] == [
        (10 / 32, [])
    ] * 2
