"""Queries that run the text operators on a directory's `documents`, `benchmark` and `labels`."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    size,
    sort_array,
    transform,
)

from linkloom.llm.decontamination import find_contamination
from linkloom.llm.exact_dedup import mark_exact_duplicates, sha256
from linkloom.llm.language import identify_languages, train_language_model
from linkloom.llm.licenses import scan_licenses
from linkloom.llm.near_dedup import mark_near_duplicates
from linkloom.llm.personal_data import BASE_KINDS, find_personal_data
from linkloom.llm.pieces import encode_texts
from linkloom.llm.quality import classify_quality
from linkloom.llm.substring_dedup import cut_near_repeats
from linkloom.llm.suffix_dedup import cut_exact_repeats
from linkloom.sources.tables import load_table

PIECE_MODEL = "piece_bpe_32k.model"

_SUBSTRING_DEDUP_COLUMNS = (
    "doc_id",
    "shares_passage",
    "n_removed",
    "source_ids",
    "removed_spans",
    "text",
)


def piece_model_path(tokenizer_dir: str | None = None) -> str:
    """Return the SentencePiece model path in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def near_repeats_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that have a near-duplicate in an earlier document."""
    return cut_near_repeats(load_table(spark, data_dir, "documents")).select(
        *_SUBSTRING_DEDUP_COLUMNS
    )


def exact_repeats_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that have an exact duplicate in an earlier document."""
    return cut_exact_repeats(load_table(spark, data_dir, "documents")).select(
        *_SUBSTRING_DEDUP_COLUMNS
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates and mark the document with the largest id in each group as kept."""
    marked = mark_exact_duplicates(
        load_table(spark, data_dir, "documents"), keep="largest"
    )
    text_sha256 = col("digest").alias("text_sha256")
    return marked.select("doc_id", "keep_id", "group_size", "kept", text_sha256)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.8 on word bigrams."""
    marked = mark_near_duplicates(
        load_table(spark, data_dir, "documents"), shingle_words=2
    )
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    documents = load_table(spark, data_dir, "documents")
    encoded = encode_texts(documents, piece_model_path(tokenizer_dir))
    return encoded.select("doc_id", "n_tokens", "round_trip", "ids")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind and its spans of PII and re-identifying terms."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return find_personal_data(load_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha256(format_spans(filter_spans(*BASE_KINDS))).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence mention positions and the licences that it names or quotes."""
    mentions = col("mentions")
    return scan_licenses(load_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(mentions).cast("bigint").alias("n_base"),
        array_min(mentions["start"]).alias("first_word"),
        array_max(mentions["start"]).alias("last_word"),
        array_join(sort_array(array_distinct(mentions["label"])), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's contaminated words and matched benchmark items by 10-gram overlap."""
    documents, benchmark = (
        load_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha256(item_ids_csv).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one fifth of the labels from training."""
    held_out = _in_fold(0, of=5)
    train_labels = load_table(spark, data_dir, "labels").filter(~held_out)
    scored = classify_quality(
        load_table(spark, data_dir, "documents"), train_labels, pass_mark=0.3
    )
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "strength"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages, holding out a quarter of the documents from training."""
    held_out = _in_fold(2, of=4)
    documents = load_table(spark, data_dir, "documents")
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "accepted",
        "languages",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of `doc_id` assigns the row to `fold`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
