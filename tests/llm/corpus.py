"""Helpers for small synthetic corpora, with edge-case rows and columns for text operators."""

import random
import re
import string
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import make_df

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "É é é \x00 😀😀",
    "one two three four",
    "w" * 70_000,
]

# Names that collide with the operators' internal columns, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "row score size count key text_key kind changes epoch copies target lot seed group "
    "component_id found blob_id rules bucket position block part _salt _salts _hot_key "
    "_lookup_doc_id a.b"
).split()

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("other").alias(name) for name in COLLIDING_COLUMNS])


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame of `doc_id` and `text`, plus columns that operators must not modify."""
    return with_colliding_columns(
        make_df(spark, "doc_id long, text string", list(rows))
    )


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def write_tables(spark: SparkSession, data_dir: Path, **tables: list[tuple]) -> str:
    """Write every table in `SCHEMAS` to `data_dir` as Parquet; omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        df = make_df(spark, schema, tables.get(name, []))
        pq.write_table(df.toArrow(), data_dir / f"{name}.parquet")
    return str(data_dir)
