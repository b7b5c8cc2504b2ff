"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import math
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm import personal_data
from linkloom.llm.personal_data import (
    find_personal_data,
    compute_disclosure_scores,
    redact_personal_data,
)
from tests.llm.corpus import (
    collect_and_check,
    make_documents_df,
    edge_case_rows,
    generate_text,
)


def extract_digits(text):
    return re.sub("[^0-9]", "", text)


def passes_luhn(text):
    products = (
        int(digit) * (1 + index % 2)
        for index, digit in enumerate(extract_digits(text)[::-1])
    )
    return sum(map(int, "".join(map(str, products)))) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda t: 12 <= len(extract_digits(t)) <= 19 and passes_luhn(t),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}
FRAGMENTS = [
    *"a@.+- (é٣_",
    "0",
    "1.",
    "25",
    "256",
    "0000",
    "4242",
    "b.c",
    "x@y.z",
    "1.2.3",
    "+1",
]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
@settings(deadline=None, max_examples=1000)
def test_entities_match_reference_regexes(text):
    expected = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    mentions = personal_data._find_mentions(
        pa.array([text]), personal_data._build_rules(())
    )
    assert [
        (mention.kind, mention.start, mention.end) for mention in mentions
    ] == expected


COMMON_TEXT = f"the ask or and room copied 1 300 é 😀 {generate_text('common', 9)}"
ROWS = [
    *(
        (n, f"the {COMMON_TEXT.split()[-n]} Quill 4711 ann@example.org")
        for n in range(1, 9)
    ),
    (10, "😀 ask QUILL, or Quill@example.net"),
    *((n, f"the room 4711 {generate_text(n, 5)}") for n in range(11, 15)),
    *((n, "the Burrow, copied: 10.0.0.1") for n in range(20, 29)),
    (30, "+4242 4242 4242 and 300.1.1.1, Dr. Vole"),
    (31, "7" * 100_000 + "a" * 100_000 + f"@ 1.1 {COMMON_TEXT} bo@example.org"),
    *((n, f"{COMMON_TEXT} {generate_text(n, 12)}") for n in range(100, 300)),
    (300, "a burrow, seen with an address in just one passage"),
    *edge_case_rows(),
]


def test_disclosure_score_is_pmi_divided_by_entity_self_information(spark):
    scores = {
        row.term: row[2:]
        for row in compute_disclosure_scores(make_documents_df(spark, ROWS)).collect()
    }
    for term, doc_freq in {"quill": 9, "4711": 12, "the": 222}.items():
        expected = math.log(len(ROWS) / doc_freq) / math.log(len(ROWS) / 8)
        assert scores[term][1] == pytest.approx(expected)
    expected = math.log(len(ROWS) / 10) / math.log(len(ROWS) / 9)
    assert scores["burrow"] == (pytest.approx(expected), None)


def test_redacts_entities_and_identifying_terms(spark, as_if_large):
    docs_df = make_documents_df(spark, ROWS, "spans", "kind", "term")
    result = collect_and_check(
        redact_personal_data(find_personal_data(docs_df, names=["dr. vole"])), ROWS
    )
    by_id = {row["doc_id"]: row for row in result}
    assert by_id[1]["text"] == f"the {COMMON_TEXT.split()[-1]}  [NUMBER] [EMAIL]"
    assert by_id[10]["text"] == "😀 ask , or [EMAIL]"
    assert by_id[10]["spans"][0] == {"start": 6, "end": 11, "kind": "term"}
    assert by_id[11]["text"].startswith("the room [NUMBER] ")
    assert by_id[20]["text"] == "the , copied: [IP]"
    assert [span["kind"] for span in by_id[30]["spans"]] == ["phone", "card", "name"]
    assert by_id[30]["text"] == "[PHONE] and 300.1.1.1, [NAME]"
    assert by_id[31]["text"].endswith(f"a@ 1.1 {COMMON_TEXT} [EMAIL]")
    unredacted = {(row["doc_id"], row["text"]) for row in result if not row["spans"]}
    assert unredacted == {row for row in ROWS if row[0] not in range(100)}
