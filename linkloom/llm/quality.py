"""Document quality scoring with a Bradley-Terry ranking model.

A document's strength is a weighted sum of its text features, and the probability that it is
preferred to another is the logistic function of the difference in strength. The weights are fitted
to preference pairs. Strengths have no natural zero, so the classification threshold is set at a
quantile of the strengths across the whole corpus.
"""

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, broadcast, col, exp, when, xxhash64

from linkloom.llm.arrays import run_start_mask, lengths_to_offsets, segment_sums
from linkloom.llm.tasks import (
    ROW_KEY_SCHEMA,
    Columns,
    join_on_row_key,
    keyed_texts,
    scan,
    checkpoint_and_free_shuffle,
)
from linkloom.llm.words import NON_SPACE, RollingHash, TokenizedTexts

# Byte classes whose relative frequencies are features. An implicit last class holds all other bytes.
BYTE_CLASSES = (
    rb"[a-z\x80-\xff]",
    rb"[A-Z]",
    rb"[0-9]",
    rb" ",
    rb"\n",
    rb"[.,;:'\"()-]",
    rb"[!?]",
)
WORD_BUCKETS = 64

# Number of equal-width histogram bins used to approximate strength quantiles.
_STEPS = 10_000

_BYTE_CLASS_TABLE = bytes(
    next(
        (
            class_id
            for class_id, pattern in enumerate(BYTE_CLASSES)
            if re.fullmatch(pattern, bytes([value]))
        ),
        len(BYTE_CLASSES),
    )
    for value in range(256)
)


def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    *,
    pass_mark: float = 0.5,
    max_examples: int = 10_000,
    pairs_per_example: int = 5,
) -> DataFrame:
    """Train on `labels` (`doc_id`, and `quality` 0 or 1) and score documents with `score_quality`.

    The weights are fitted on up to `max_examples` labelled ids per class, sampled by hash. Each is
    paired with the other class at least `pairs_per_example` times. The threshold quantile maximises
    accuracy on all labelled ids. Null labels, ids with conflicting labels and ids without a
    document are ignored. If either class has no examples, all documents tie and pass.
    """
    spark = documents.sparkSession
    examples = _unanimous_labels(labels)
    positive_ids, negative_ids = (
        _sample_ids(examples, is_good, max_examples) for is_good in (True, False)
    )
    n_pairs = (
        pairs_per_example * max(len(positive_ids), len(negative_ids))
        if len(positive_ids) and len(negative_ids)
        else 0
    )
    permute = np.random.default_rng(0).permutation
    winners, losers = (
        permute(np.resize(ids, n_pairs)) for ids in (positive_ids, negative_ids)
    )
    preferences = spark.createDataFrame(
        pa.table({"winner_id": winners, "loser_id": losers})
    )
    weights = fit_ranking(
        documents, preferences, max_pairs=pairs_per_example * max_examples
    )
    return score_quality(documents, weights, examples, pass_mark=pass_mark)


def fit_ranking(
    documents: DataFrame,
    preferences: DataFrame,
    *,
    max_pairs: int = 50_000,
    ridge: float = 1e-3,
) -> np.ndarray:
    """Fit feature weights on up to `max_pairs` (`winner_id`, `loser_id`) pairs, sampled by hash.

    Pairs with a null or unknown id are ignored. If several texts share an id, the one with the
    highest fraction of lowercase letters is used.
    """
    pairs = preferences.select("winner_id", "loser_id").dropna()
    pairs = (
        pairs.orderBy(xxhash64(*pairs.columns), *pairs.columns)
        .limit(max_pairs)
        .toArrow()
    )
    pairs = np.stack([column.to_numpy() for column in pairs.columns]).astype(np.int64)
    ids = np.unique(pairs)
    ids_df = documents.sparkSession.createDataFrame(pa.table({"doc_id": ids}))
    n_features = text_features(pa.array([""])).shape[1]

    def extract_features(batch: pa.RecordBatch) -> Iterator[Columns]:
        values = pa.FixedSizeListArray.from_arrays(
            text_features(batch["text"]).ravel(), n_features
        )
        yield batch["doc_id"], values

    texts = (
        keyed_texts(documents)
        .drop("text_hash")
        .join(broadcast(ids_df), "doc_id", "semi")
    )
    doc_features = scan(
        texts, "doc_id BIGINT, features ARRAY<DOUBLE>", extract_features
    )
    doc_features = (
        doc_features.groupBy("doc_id")
        .agg(F.max("features").alias("features"))
        .toArrow()
    )
    values = (
        pc.list_flatten(doc_features["features"]).to_numpy().reshape(-1, n_features)
    )
    features = np.full((len(ids), n_features), np.nan)
    features[np.searchsorted(ids, doc_features["doc_id"].to_numpy())] = values

    winners, losers = np.searchsorted(ids, pairs)
    differences = features[winners] - features[losers]
    return minimise_pairwise_loss(differences[~np.isnan(differences[:, 0])], ridge)


def minimise_pairwise_loss(differences: np.ndarray, ridge: float) -> np.ndarray:
    """Minimise `mean(log(1 + exp(-differences @ w))) + ridge * (w @ w) / 2` with Newton's method."""
    n_pairs, n_features = differences.shape
    weights = np.zeros(n_features)

    def loss(w: np.ndarray) -> float:
        return np.logaddexp(0, -differences @ w).mean() + ridge * (w @ w) / 2

    while n_pairs:
        misrank_prob = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = ridge * weights - differences.T @ misrank_prob / n_pairs
        hessian = (
            (differences.T * (misrank_prob * (1 - misrank_prob)))
            @ differences
            / n_pairs
        )
        step = np.linalg.solve(hessian + ridge * np.eye(n_features), gradient)
        if gradient @ step < 1e-12:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights


def score_quality(
    documents: DataFrame,
    weights: np.ndarray,
    quantile: float | DataFrame,
    *,
    pass_mark: float = 0.5,
) -> DataFrame:
    """Add `strength`, `score` (0 to 1) and `predicted` (1 if `score >= pass_mark`, else 0).

    `quantile` is the fraction of the corpus that may fail. Alternatively, pass a DataFrame of
    `doc_id` and boolean `good` to select the quantile that maximises accuracy on those labels.
    Scores increase with strength and reach `pass_mark` at that quantile; ties there all pass.

    A null text is scored as an empty string. Duplicate rows count once towards the quantile and get
    the same score. Strength depends only on the text, and empty input gives empty output.
    """

    def compute_strengths(batch: pa.RecordBatch) -> Iterator[Columns]:
        strengths = (text_features(batch["text"]) * weights).sum(axis=1)
        yield batch["doc_id"], batch["text_hash"], strengths

    strengths = scan(
        keyed_texts(documents), f"{ROW_KEY_SCHEMA}, strength DOUBLE", compute_strengths
    )
    strengths = checkpoint_and_free_shuffle(strengths.distinct())
    # Features lie between 0 and 1, which bounds the range of strengths.
    threshold = _strength_quantile(
        strengths, quantile, step=max(float(np.abs(weights).sum()), 1) / _STEPS
    )
    logit = col("strength") - threshold + math.log(pass_mark / (1 - pass_mark))
    scored = join_on_row_key(documents, strengths).withColumn(
        "score", 1 / (1 + exp(-logit))
    )
    return scored.withColumn("predicted", (col("score") >= pass_mark).cast("int"))


def text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of features in [0, 1] per text: byte classes, repetition, length, vocabulary."""
    words = TokenizedTexts(texts, NON_SPACE)
    hashes, rows = words.hashes(), words.rows()
    byte_classes = np.frombuffer(words.data.translate(_BYTE_CLASS_TABLE), np.uint8)
    byte_counts = np.diff(words.byte_offsets)
    rolling_hash = RollingHash(hashes)
    buckets = (hashes % np.uint64(WORD_BUCKETS)).view(np.int64)
    return np.column_stack(
        [
            np.sqrt(
                _normalised_histograms(byte_classes, byte_counts, len(BYTE_CLASSES) + 1)
            ),
            _normalised_histograms(
                byte_classes[words.ends - 1], words.counts, len(BYTE_CLASSES) + 1
            ),
            segment_sums(~run_start_mask(hashes, rows), words.offsets)
            / np.maximum(words.counts, 1),
            *(
                _duplicate_ngram_fraction(words, rolling_hash, length)
                for length in (1, 3)
            ),
            1 / np.sqrt(1 + words.counts),
            words.counts / byte_counts,
            _normalised_histograms(buckets, words.counts, WORD_BUCKETS),
        ]
    )


def _normalised_histograms(
    values: np.ndarray, counts: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return a normalised histogram per text, where `counts` is each text's number of `values`."""
    flat_idx = np.repeat(np.arange(len(counts)) * n_bins, counts) + values
    histograms = np.bincount(flat_idx, minlength=len(counts) * n_bins).reshape(
        -1, n_bins
    )
    return histograms / np.maximum(counts, 1)[:, None]


def _duplicate_ngram_fraction(
    words: TokenizedTexts, rolling_hash: RollingHash, length: int
) -> np.ndarray:
    """Return the fraction of each text's `length`-word n-grams that occur earlier in that text."""
    counts = np.maximum(words.counts - length + 1, 0)
    ngram_hashes = rolling_hash.grams(length)[words.window_starts(length)]
    rows = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    sorted_keys = np.sort(rows << np.uint64(32) | ngram_hashes >> np.uint64(32))
    return segment_sums(
        ~run_start_mask(sorted_keys), lengths_to_offsets(counts)
    ) / np.maximum(counts, 1)


def _unanimous_labels(labels: DataFrame) -> DataFrame:
    """Return each `doc_id` whose labels are all 1 or all 0, with that label as boolean `good`."""
    grouped = labels.groupBy(col("doc_id").cast("bigint").alias("doc_id"))
    all_positive, all_negative = (
        bool_and(col("quality") == quality) for quality in (1, 0)
    )
    return grouped.agg(
        when(all_positive | all_negative, all_positive).alias("good")
    ).dropna()


def _sample_ids(examples: DataFrame, is_good: bool, max_examples: int) -> np.ndarray:
    class_examples = examples.filter(col("good") == is_good)
    sampled = class_examples.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    return np.array([row.doc_id for row in sampled.collect()], np.int64)


def _strength_quantile(
    strengths: DataFrame, quantile: float | DataFrame, step: float
) -> float:
    """Return the strength threshold at `quantile`, using a histogram of the whole corpus."""
    bin_column = F.round(col("strength") / step).cast("bigint").alias("level")
    binned = strengths.select("doc_id", bin_column)
    histogram = sorted(binned.groupBy("level").count().collect())
    if not histogram:
        return 0.0
    bins, counts = np.array(histogram).T
    # Place a candidate threshold below each non-empty bin, halfway to the previous one.
    thresholds = (bins + np.append(bins[0] - 2, bins[:-1])) / 2
    fractions_below = lengths_to_offsets(counts)[:-1] / counts.sum()
    if isinstance(quantile, DataFrame):
        quantile = fractions_below[
            _best_threshold(binned.join(quantile, "doc_id"), thresholds)
        ]
    return float(
        thresholds[np.searchsorted(fractions_below, quantile, side="right") - 1] * step
    )


def _best_threshold(examples: DataFrame, thresholds: np.ndarray) -> int:
    """Return the index of the most accurate threshold; ties go to the one nearest their midpoint."""
    net_positive = F.sum(when(col("good"), 1).when(~col("good"), -1).otherwise(0))
    histogram = sorted(examples.groupBy("level").agg(net_positive).collect())
    bins, net_counts = np.array(histogram, np.int64).reshape(-1, 2).T
    errors = lengths_to_offsets(net_counts)[np.searchsorted(bins, thresholds)]
    best_idx = np.flatnonzero(errors == errors.min())
    return best_idx[
        np.abs(
            thresholds[best_idx]
            - (thresholds[best_idx[0]] + thresholds[best_idx[-1]]) / 2
        ).argmin()
    ]
