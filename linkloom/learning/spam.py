"""Score pages for link spam using logistic regression on graph features."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    log,
    log1p,
    when,
    xxhash64,
)

from linkloom.operators.edges import drop_self_loops, label_ends
from linkloom.operators.page_ids import assign_page_ids
from linkloom.operators.pagerank import rank_edges
from linkloom.operators.sites import is_cross_site, get_page_sites
from linkloom.operators.skew import find_hot_keys, skew_lookup_join
from linkloom.scratch import keeping_only_result, materialize, materialize_with_metrics

REGULARIZATION = 0.01


@keeping_only_result
def spam_scores(edges: DataFrame, catalog: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `page` and a `spam_score` from 0 to 1 for every page in `edges`.

    `labels` holds the training labels as `page` and `is_spam`. If either class is missing, no model
    is trained and all pages get the same score.
    """
    features, class_counts = materialize_with_metrics(
        page_features(edges, catalog, labels),
        spam=count_if("is_spam"),
        honest=count_if(~col("is_spam")),
    )
    if not (class_counts["spam"] and class_counts["honest"]):
        prior = (class_counts["spam"] + 1) / (
            class_counts["spam"] + class_counts["honest"] + 2
        )
        return features.select("page", lit(prior).alias("spam_score"))

    feature_cols = features.drop("page", "is_spam").columns
    assembled = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        features
    )
    training = assembled.filter(col("is_spam").isNotNull())
    training = training.select(
        "features", col("is_spam").cast("double").alias("label")
    ).persist()
    try:
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=REGULARIZATION
        )
        model = regression.fit(training)
    finally:
        training.unpersist()
    # Round for reproducible scores, since the last digits depend on summation order.
    return model.transform(assembled).select(
        "page", F.round("prediction", 6).alias("spam_score")
    )


def page_features(edges: DataFrame, catalog: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `page`, `is_spam` and numeric features, none of which leaks the page's own label."""
    pages = materialize(
        rank_edges(edges, by_host=True)
        .join(get_page_sites(catalog), "page", "left")
        .join(labels.select("page", "is_spam"), "page", "left")
    )
    pages = materialize(
        pages.join(_neighbour_counts(edges, pages), "page", "left").fillna(0)
    )
    site_stats = pages.groupBy("site").agg(
        count("*").alias("site_pages"),
        count("is_spam").alias("site_labels"),
        count_if("is_spam").alias("site_spam"),
        F.sum("neighbours").alias("site_neighbours"),
        F.sum("outside").alias("site_outside"),
        F.sum("exchanges").alias("site_exchanges"),
    )
    pages = skew_lookup_join(pages, site_stats, "site", "left")

    own_label = col("is_spam").isNotNull().cast("int")
    own_spam = col("is_spam").eqNullSafe(True).cast("int")
    features = {
        "log_rank": log("rank"),
        "log_sources": log1p("sources"),
        "log_targets": log1p("targets"),
        "outside_share": _smoothed_ratio("outside", "neighbours"),
        "exchange_share": _smoothed_ratio("exchanges", "neighbours"),
        "source_odds": _log_odds(col("spam_sources"), col("labelled_sources")),
        "target_odds": _log_odds(col("spam_targets"), col("labelled_targets")),
        "log_site_pages": log("site_pages"),
        "site_outside_share": _smoothed_ratio("site_outside", "site_neighbours"),
        "site_exchange_share": _smoothed_ratio("site_exchanges", "site_neighbours"),
        "site_odds": _log_odds(
            col("site_spam") - own_spam, col("site_labels") - own_label
        ),
    }
    feature_cols = [
        coalesce(value, lit(0.0)).alias(name) for name, value in features.items()
    ]
    return pages.select("page", "is_spam", *feature_cols)


def _neighbour_counts(edges: DataFrame, pages: DataFrame) -> DataFrame:
    """Count each page's distinct incoming and outgoing neighbours by category."""
    graph = assign_page_ids(drop_self_loops(edges).select("src", "dst"))
    names = graph.pages.select("id", "page")
    site_hash = when(col("site").isNotNull(), xxhash64("site"))
    attributes = names.join(pages, "page").select("id", site_hash, "is_spam")
    attributes = materialize(attributes.toDF("page", "site", "is_spam"))

    # Shuffle each neighbour pair as one row of ids; expand to both directions only for counting.
    is_forward = col("src") < col("dst")
    pairs = graph.edges.groupBy(least("src", "dst"), greatest("src", "dst"))
    pairs = pairs.agg(bool_or(is_forward), bool_or(~is_forward)).toDF(
        "src", "dst", "to_dst", "to_src"
    )
    pairs = label_ends(pairs, attributes, hot=find_hot_keys(graph.edges, "src", "dst"))
    endpoints = expr(
        "stack(2, src, to_src, to_dst, dst_is_spam, dst, to_dst, to_src, src_is_spam)"
    )
    neighbours = pairs.select(
        "src_site", "dst_site", endpoints.alias("id", "source", "target", "spam")
    )
    is_source = col("source")
    is_target = col("target")
    is_spam = col("spam")
    counts = neighbours.groupBy("id").agg(
        count("*").alias("neighbours"),
        count_if(is_source).alias("sources"),
        count_if(is_target).alias("targets"),
        count_if(is_cross_site()).alias("outside"),
        count_if(is_cross_site() & is_source & is_target).alias("exchanges"),
        count_if(is_source & is_spam.isNotNull()).alias("labelled_sources"),
        count_if(is_source & is_spam).alias("spam_sources"),
        count_if(is_target & is_spam.isNotNull()).alias("labelled_targets"),
        count_if(is_target & is_spam).alias("spam_targets"),
    )
    return names.join(counts, "id").drop("id")


def _smoothed_ratio(numerator: str, denominator: str) -> Column:
    return col(numerator) / (col(denominator) + 1)


def _log_odds(spam_count: Column, labelled_count: Column) -> Column:
    return log((spam_count + 1) / (labelled_count - spam_count + 1))
