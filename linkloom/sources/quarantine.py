"""Validation and quarantine of rows that cannot be parsed or written."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp


class MalformedInputError(ValueError):
    """Raised when a row fails validation in strict mode."""


def get_quarantine_path(output_path: str) -> str:
    """Return the quarantine path for rows rejected from `output_path`."""
    return output_path.rstrip("/") + "_quarantine"


def get_rejected_rows(df: DataFrame, reject_reason: Column) -> DataFrame:
    """Return the rows with a non-null `reject_reason`, adding it as the `problem` column."""
    return df.withColumn("problem", reject_reason).filter(col("problem").isNotNull())


def validate_rows(
    df: DataFrame, reject_reason: Column, *, strict: bool, quarantine: str | None
) -> DataFrame:
    """Return the rows where `reject_reason` is null.

    Rejected rows are appended to the Parquet table at `quarantine`, if set. In `strict` mode,
    any rejected row then raises `MalformedInputError`.
    """
    rejected_df = get_rejected_rows(df, reject_reason)
    if quarantine is not None:
        quarantine_df = rejected_df.withColumn("quarantined_at", current_timestamp())
        quarantine_df.write.mode("append").parquet(quarantine)
    if strict and (sample_row := rejected_df.first()) is not None:
        raise MalformedInputError(f"Unusable input, for example {sample_row}")
    return df.filter(reject_reason.isNull())
