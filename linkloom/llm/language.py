"""Language identification with support for multilingual documents.

Each language is modelled as a distribution over hashed byte trigrams. Documents are split into
short segments, each assumed to come from one language in a mixture with unknown proportions.
Expectation-maximisation (EM) estimates those proportions, and a language is added to a document's
mixture only if it improves the log-likelihood by more than a penalty.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from linkloom.llm.arrays import lengths_to_offsets, concat_ranges
from linkloom.llm.tasks import (
    Columns,
    with_computed_columns,
    iter_slices,
    clean_text_column,
)
from linkloom.llm.words import overlapping_int_view, text_bytes

UNDETERMINED = "und"

GRAM_BYTES = 3
SEGMENT_BYTES = 48

# A model has one weight per language and bucket, so this limit caps its size at 128 MB.
MAX_LANGUAGES = 512
_BUCKET_BITS = 16
_NO_GRAM_BUCKET = 1 << _BUCKET_BITS
_NUM_BUCKETS = _NO_GRAM_BUCKET + 1

# Interpolation weight for smoothing each language's distribution with the mean of all languages.
_SMOOTHING = 0.01
# EM convergence threshold on the improvement in a document's log-likelihood.
_TOLERANCE = 1e-3
_MIN_LOG_LIKELIHOOD = -200.0

_RESULT_SCHEMA = "lang_pred STRING, score DOUBLE, languages ARRAY<STRUCT<lang: STRING, share: DOUBLE>>"


class LanguageModel(NamedTuple):
    """Sorted language names, their log priors and log-likelihoods, and a mask of observed buckets."""

    languages: list[str]
    priors: np.ndarray
    weights: np.ndarray
    seen: np.ndarray


def train_language_model(examples: DataFrame) -> LanguageModel:
    """Train a trigram model on the `text` of rows with a non-null `lang`, including duplicates."""
    labelled = examples.filter(col("lang").isNotNull()).select(
        "lang", clean_text_column().alias("text")
    )
    doc_counts = dict(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages")
    languages = sorted(doc_counts)
    cell_count = len(languages) * _NUM_BUCKETS

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(cell_count, np.int64)
        for batch in batches:
            lang_indices = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            for chunk in iter_slices(batch["text"]):
                buckets, offsets = _gram_buckets(batch["text"][chunk])
                np.add.at(
                    counts,
                    buckets
                    + np.repeat(lang_indices[chunk] * _NUM_BUCKETS, np.diff(offsets)),
                    1,
                )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "grams": counts[cells]})

    partial_counts = labelled.mapInArrow(count_trigrams, "cell BIGINT, grams BIGINT")
    totals = partial_counts.groupBy("cell").agg(F.sum("grams").alias("grams")).toArrow()
    counts = np.zeros(cell_count, np.float32)
    counts[totals["cell"].to_numpy()] = totals["grams"].to_numpy()
    counts = counts.reshape(-1, _NUM_BUCKETS)
    counts[:, _NO_GRAM_BUCKET] = 0

    lang_probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    mean_probs = lang_probs.sum(axis=0) / max(len(languages), 1)
    seen = mean_probs > 0
    # Trigrams overlap, so divide by GRAM_BYTES to avoid counting each byte three times.
    weights = (
        np.log(
            np.where(seen, (1 - _SMOOTHING) * lang_probs + _SMOOTHING * mean_probs, 1)
        )
        / GRAM_BYTES
    )
    priors = np.log(
        [doc_counts[language] / sum(doc_counts.values()) for language in languages]
    )
    return LanguageModel(languages, priors, weights, seen)


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    *,
    penalty: float = 6.0,
    min_score: float = 0.4,
) -> DataFrame:
    """Add `lang_pred`, `score`, `languages` (sorted by descending share) and `accepted`.

    Each additional language must improve the log-likelihood by more than `penalty` plus half the
    log of the segment count. `score` is the product of the primary language's share, its posterior
    probability on the segments assigned to it, and the fraction of trigrams seen in training.
    A document is accepted if its score is at least `min_score`.

    Texts that are null or contain no letters are labelled `und`, score 0 and are not accepted. The
    same applies to all texts if the model has no languages. Ties are broken by language name.
    Results depend only on the full text, not on IDs, duplicate rows or other columns.
    """
    predictions = with_computed_columns(
        documents,
        _RESULT_SCHEMA,
        lambda texts: _identify_batch(texts, model, penalty),
        clean_text_column(),
    )
    return predictions.withColumn(
        "accepted", (size("languages") > 0) & (col("score") >= min_score)
    )


def fit_mixtures(
    likelihoods: np.ndarray, segment_counts: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over each document's allowed languages and return the shares and log-likelihoods.

    `likelihoods` has one row per language and one column per segment. `segment_counts` gives the
    number of consecutive columns that belong to each document.
    """
    shares = allowed / allowed.sum(axis=0)
    log_likelihood = np.full(len(segment_counts), -np.inf)
    active_docs = np.arange(len(segment_counts))
    while len(active_docs):
        starts = lengths_to_offsets(segment_counts)[:-1]
        joint = likelihoods * np.repeat(shares[:, active_docs], segment_counts, axis=1)
        marginal = joint.sum(axis=0)
        shares[:, active_docs] = (
            np.add.reduceat(joint / marginal, starts, axis=1) / segment_counts
        )
        new_log_likelihood = np.add.reduceat(np.log(marginal), starts)
        improved = new_log_likelihood - log_likelihood[active_docs] > _TOLERANCE
        log_likelihood[active_docs] = new_log_likelihood
        likelihoods = likelihoods.compress(np.repeat(improved, segment_counts), axis=1)
        active_docs = active_docs[improved]
        segment_counts = segment_counts[improved]
    return shares, log_likelihood


def select_mixtures(
    likelihoods: np.ndarray, segment_counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each document's top-k language shares, choosing k by penalised log-likelihood."""
    all_allowed = np.ones((len(likelihoods), len(segment_counts)), bool)
    shares, upper_bound = fit_mixtures(likelihoods, segment_counts, all_allowed)
    ranks = np.argsort(np.argsort(-shares, axis=0, kind="stable"), axis=0)
    lang_penalty = penalty + np.log(segment_counts) / 2
    best_scores = np.full(len(segment_counts), -np.inf)
    for k in range(1, len(likelihoods) + 1):
        can_improve = upper_bound - k * lang_penalty > best_scores
        active_docs = np.flatnonzero(can_improve)
        if not len(active_docs):
            break
        active_likelihoods = likelihoods.compress(
            np.repeat(can_improve, segment_counts), axis=1
        )
        new_shares, log_likelihood = fit_mixtures(
            active_likelihoods, segment_counts[active_docs], ranks[:, active_docs] < k
        )
        penalised_scores = log_likelihood - k * lang_penalty[active_docs]
        improved = penalised_scores > best_scores[active_docs]
        best_scores[active_docs[improved]] = penalised_scores[improved]
        shares[:, active_docs[improved]] = new_shares[:, improved]
    return shares


def _gram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the trigram hash bucket at each byte of the space-padded texts, and the text offsets."""
    data, offsets = text_bytes(texts, " ", " ")
    grams = overlapping_int_view(data.lower(), "<u4") & np.uint32(256**GRAM_BYTES - 1)
    grams *= np.uint32(0x9E3779B1)
    buckets = (grams >> np.uint32(32 - _BUCKET_BITS)).astype(np.int64)
    for bytes_from_end in range(1, GRAM_BYTES):
        buckets[offsets[1:] - bytes_from_end] = _NO_GRAM_BUCKET
    return buckets, offsets


def _identify_batch(texts: pa.Array, model: LanguageModel, penalty: float) -> Columns:
    if not model.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts)), [[]] * len(texts)
    buckets, offsets = _gram_buckets(texts)
    lengths = np.diff(offsets)
    segment_counts = -(-lengths // SEGMENT_BYTES)
    rows = np.repeat(np.arange(len(texts)), segment_counts)
    starts = (
        offsets[rows]
        + concat_ranges(0, segment_counts) * lengths[rows] // segment_counts[rows]
    )
    log_probs = np.stack(
        [np.add.reduceat(weights.take(buckets), starts) for weights in model.weights]
    )
    log_probs = log_probs + model.priors[:, None] / segment_counts[rows]
    log_probs = np.maximum(log_probs - log_probs.max(axis=0), _MIN_LOG_LIKELIHOOD)

    shares = select_mixtures(np.exp(log_probs), segment_counts, penalty)
    gram_coverage = np.add.reduceat(
        model.seen.take(buckets), offsets[:-1], dtype=np.int64
    )
    gram_coverage = gram_coverage / np.maximum(lengths - (GRAM_BYTES - 1), 1)
    score = (
        shares.max(axis=0)
        * _confidence(log_probs, segment_counts, shares)
        * gram_coverage
    )

    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    labels = pa.array([*model.languages, UNDETERMINED])
    primary_lang = np.where(has_letter, shares.argmax(axis=0), len(model.languages))
    return (
        labels.take(primary_lang),
        np.minimum(score, 1) * has_letter,
        _to_language_lists(shares * has_letter, labels),
    )


def _confidence(
    log_probs: np.ndarray, segment_counts: np.ndarray, shares: np.ndarray
) -> np.ndarray:
    """Return the posterior of each document's primary language over the segments assigned to it."""
    primary_lang = shares.argmax(axis=0)
    joint = np.exp(log_probs) * np.repeat(shares, segment_counts, axis=1)
    responsibilities = joint[
        np.repeat(primary_lang, segment_counts), np.arange(log_probs.shape[1])
    ] / joint.sum(axis=0)
    log_evidence = np.add.reduceat(
        log_probs * responsibilities, lengths_to_offsets(segment_counts)[:-1], axis=1
    )
    odds = np.exp(log_evidence - log_evidence.max(axis=0))
    return odds[primary_lang, np.arange(len(segment_counts))] / odds.sum(axis=0)


def _to_language_lists(shares: np.ndarray, labels: pa.Array) -> pa.Array:
    lang_indices, rows = np.nonzero(shares)
    order = np.lexsort((lang_indices, -shares[lang_indices, rows], rows))
    lang_indices = lang_indices[order]
    rows = rows[order]
    entries = pa.StructArray.from_arrays(
        [labels.take(lang_indices), shares[lang_indices, rows]], ["lang", "share"]
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.count_nonzero(shares, axis=0)), entries
    )
