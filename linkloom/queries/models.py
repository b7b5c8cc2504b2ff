"""Model queries that train on earlier data and hold out later data for testing."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from linkloom.learning.new_links import predict_links
from linkloom.learning.spam import spam_scores
from linkloom.learning.topics import infer_topics
from linkloom.learning.vectors import page_embeddings
from linkloom.queries import inputs
from linkloom.scratch import scratch_folder
from linkloom.sources.tables import write_table

# Train/test cutoffs: records dated on or after these timestamps are held out.
REVIEWS_HELD_OUT = datetime(2025, 3, 1, tzinfo=UTC)
TOPICS_HELD_OUT = datetime(2024, 11, 1, tzinfo=UTC)
LINKS_HELD_OUT = datetime(2025, 3, 1, tzinfo=UTC)


def learn_spam_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a link-spam score for every page, training on reviews before the cutoff."""
    labels = inputs.load_verdicts(spark, data_dir)
    labels = labels.withColumn("split", _split(col("reviewed_at") >= REVIEWS_HELD_OUT))
    edges = inputs.edges(spark, data_dir)
    catalog = inputs.catalog(spark, data_dir)
    return _with_split(spam_scores(edges, catalog, _filter_train_split(labels)), labels)


def learn_page_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a topic for every page from the labels of pages first seen before the cutoff."""
    edges = inputs.edges(spark, data_dir)
    catalog = inputs.catalog(spark, data_dir)
    split = _split(col("first_seen") >= TOPICS_HELD_OUT).alias("split")
    labels = catalog.filter(col("topic").isNotNull()).select("page", "topic", split)
    return _with_split(
        infer_topics(edges, catalog, _filter_train_split(labels)), labels
    )


def learn_new_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each page's ten most likely new link targets from links seen before the cutoff."""
    train_edges = inputs.edges(spark, data_dir).filter(col("seen_at") < LINKS_HELD_OUT)
    return predict_links(train_edges, inputs.catalog(spark, data_dir))


def learn_page_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 32-dimensional embedding for every page and write the result to a table."""
    embeddings = page_embeddings(inputs.edges(spark, data_dir))
    return write_table(embeddings, scratch_folder(spark, "vectors"))


def _split(is_held_out: Column) -> Column:
    return when(is_held_out, "test").otherwise("train")


def _filter_train_split(labels: DataFrame) -> DataFrame:
    return labels.filter(col("split") == "train").drop("split")


def _with_split(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    split = coalesce("split", lit("unlabelled")).alias("split")
    joined = predictions.join(labels.select("page", "split"), "page", "left")
    return joined.select("page", split, *predictions.drop("page").columns)
