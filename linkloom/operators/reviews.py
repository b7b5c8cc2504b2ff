"""Verdicts from spam reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return `page`, `is_spam` and `reviewed_at` for each page's latest non-null verdict."""
    return (
        reviews.filter(col("is_spam").isNotNull())
        .groupBy("page")
        .agg(
            max_by("is_spam", struct("reviewed_at", "review_id")).alias("is_spam"),
            F.max("reviewed_at").alias("reviewed_at"),
        )
    )
