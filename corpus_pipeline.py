"""Pipeline that turns raw documents into token ids for training.

Each stage processes the full output of the previous one. Its result is checkpointed to shared
storage, so losing an executor recomputes at most part of one stage. Every stage supports empty
input and passes extra columns through, regardless of their names.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from linkloom.llm.decontamination import find_contamination
from linkloom.llm.exact_dedup import mark_exact_duplicates
from linkloom.llm.language import identify_languages, train_language_model
from linkloom.llm.near_dedup import mark_near_duplicates
from linkloom.llm.pieces import encode_texts
from linkloom.llm.queries import piece_model_path
from linkloom.llm.tasks import checkpoint_and_free_shuffle
from linkloom.scratch import temporary_tables
from linkloom.sources.tables import load_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on rows with a `lang`, and drop texts in no known language.

    Texts that are null, empty or contain no letters are dropped. A row's own `lang` is only a
    training label and may be null. If no row has one, no language is known and all are dropped.
    """
    model = train_language_model(docs)
    return _apply_filter(
        docs, lambda df: identify_languages(df, model).filter("accepted")
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id.

    Null and empty texts are treated as equal. Identical rows are kept once. A row with a null id
    is kept only if no duplicate has an id.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        retained = mark_exact_duplicates(df, keep="largest").filter("kept")
        return retained.dropDuplicates(["keep_id", "digest"])

    return _apply_filter(docs, deduplicate)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (0.8 similarity on five-word shingles).

    Rows with no words or no id are never matched and are kept. Rows that share an id are kept or
    dropped together.
    """
    return _apply_filter(docs, lambda df: mark_near_duplicates(df).filter("kept"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains ten consecutive words of a `benchmark` item, or a whole item.

    Null and empty texts are kept.
    """
    benchmark = load_table(spark, sf_dir, "benchmark")
    is_clean = ~col("contaminated")
    return _apply_filter(
        docs, lambda df: find_contamination(df, benchmark).filter(is_clean)
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text, adding or replacing the `ids`, `n_tokens` and `round_trip` columns.

    Null and empty texts produce no token ids.
    """
    return encode_texts(docs, piece_model_path())


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, keeping only the final checkpoint."""
    docs = load_table(spark, sf_dir, "documents")
    *filters, (_, last_stage) = STAGES
    with temporary_tables(spark):
        for _, stage in filters:
            docs = checkpoint_and_free_shuffle(stage(spark, docs, sf_dir))
        return checkpoint_and_free_shuffle(last_stage(spark, docs, sf_dir), result=True)


def _apply_filter(
    docs: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Filter `docs` with `filter_fn`, preserving the original schema and column values."""
    return filter_fn(docs.select("doc_id", "text", struct("*").alias("row"))).select(
        "row.*"
    )
