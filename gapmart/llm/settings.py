"""Input tables and production settings shared by the queries and the pipeline."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession

from gapmart.llm.expressions import assign_fold
from gapmart.operators.columns import require_columns

SECRET_CONFIG_KEY = "spark.gapmart.surrogateSecret"

# Weights are assigned round-robin to the sources, sorted by code point.
SOURCE_WEIGHTS = (5, 2, 1)

_REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "quality"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
    "conversations": ("conv_id", "turn", "role", "text"),
}

_log = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`, raising an error if a required column is missing."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return require_columns(df, _REQUIRED_COLUMNS[name], name)


def is_held_out_label() -> Column:
    """Return a predicate for the 25% of documents held out to evaluate the classifier."""
    return assign_fold("doc_id", 4).eqNullSafe(2)


def get_surrogate_secret(spark: SparkSession) -> str:
    """Return the secret key for surrogates. The fallback is public, so use it only in test runs."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not secret:
        _log.warning(
            "%s is not set: surrogates can be reversed by guessing", SECRET_CONFIG_KEY
        )
    return secret or "trial run"
