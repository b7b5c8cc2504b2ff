"""Small synthetic test corpora. All prose is generated from random syllables."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.helpers import table

SYLLABLES = {
    "en": ["th", "er", "ing", "wh", "ly", "sh", "ea", "nd", "ou", "ble"],
    "de": ["sch", "ung", "pf", "ä", "keit", "zu", "ß", "ver", "ich", "ö"],
    "es": ["ción", "ñ", "ll", "ado", "rr", "que", "os", "í", "ja", "bo"],
}

Rows = list[tuple[int | None, str | None]]


def generate_text(seed: object, num_words: int, lang: str = "en") -> str:
    rng = random.Random(f"{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=4)) for _ in range(num_words)
    )


def edit_words(text: str, positions: Iterable[int], tag: object = "") -> str:
    words = text.split()
    for pos in positions:
        words[pos] = f"edit{tag}x{pos}"
    return " ".join(words)


def edge_case_rows(first_id: int = 9000) -> Rows:
    """Return null, empty, blank, duplicate and very long texts, and null, duplicate and extreme IDs."""
    texts = [None, "", " \n\t", "Word", "İ ẞ ÄÖ 😀 \x00 中文"]
    texts += [generate_text("long", 60_000), "z" * 200_000]
    duplicate_row = (first_id + 20, generate_text("twice", 70))
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (first_id + 21, generate_text("one text", 70)),
        (first_id + 21, generate_text("another text", 70)),
        (None, generate_text("no id", 70)),
        (None, None),
        (2**63 - 1, generate_text("largest id", 70)),
        (-(2**63), generate_text("smallest id", 70)),
    ]


def make_documents_df(
    spark: SparkSession, rows: Rows, *extra_columns: str
) -> DataFrame:
    """Create documents with `note`, `text_hash` and any extra columns set to their own names."""
    extras = ("note", "text_hash", *extra_columns)
    schema = ", ".join(
        ["doc_id BIGINT", "text STRING", *(f"`{name}` STRING" for name in extras)]
    )
    return table(spark, schema, [(*row, *extras) for row in rows])


def collect_and_check(df: DataFrame, input_rows: Rows) -> list[dict]:
    """Collect `df`, asserting that each input row appears once with its passthrough columns."""
    records = df.toArrow().to_pylist()
    assert len(set(df.columns)) == len(df.columns)
    assert sorted(repr(row["doc_id"]) for row in records) == sorted(
        repr(row[0]) for row in input_rows
    )
    assert all(
        (row["note"], row["text_hash"]) == ("note", "text_hash") for row in records
    )
    return records


def collect_by_id(df: DataFrame, input_rows: Rows) -> dict:
    return {row["doc_id"]: row for row in collect_and_check(df, input_rows)}


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def grams(words: list, length: int) -> list[tuple]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def word_indices_in_spans(spans: list[dict]) -> set[int]:
    return {pos for span in spans for pos in range(span["start"], span["end"])}


def write_table(
    directory: Path, name: str, column_types: dict[str, str], rows: list[tuple]
) -> str:
    records = [dict(zip(column_types, row)) for row in rows]
    schema = pa.schema(column_types.items())
    pq.write_table(pa.Table.from_pylist(records, schema), directory / f"{name}.parquet")
    return str(directory)
