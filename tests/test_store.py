"""Tests for writing, overwriting and reading tables."""

import csv
import logging
import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from gapmart.errors import MissingInputError, RejectedRowsError
from gapmart.sources.store import TableStore
from gapmart.sources.tables import read_table
from tests.helpers import make_df, collect_sorted_rows


def list_part_files(store: TableStore, table_name: str) -> list[Path]:
    return sorted(Path(store.export_location(table_name)).glob("part-*"))


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_table_can_be_overwritten_with_derived_dataframe(spark, tmp_path, file_format):
    store = TableStore(spark, tmp_path, file_format)
    original_df = store.write("numbers", spark.range(3))
    original_location = store.location("numbers")
    store.write("numbers", original_df.filter("id > 0"))

    reopened_store = TableStore(spark, tmp_path)
    assert collect_sorted_rows(reopened_store.read("numbers")) == [(1,), (2,)]
    assert reopened_store.receipt("numbers")["rows"] == 2
    old_exports = [f"{store.location('numbers')}.replaced.csv"] * (file_format == "csv")
    assert reopened_store.superseded("numbers") == [original_location, *old_exports]


def test_csv_export_is_overwritten_at_stable_path(spark, tmp_path):
    for row_count, file_format in [(5, "csv"), (3, "csv"), (2, "parquet")]:
        TableStore(spark, tmp_path, file_format).write(
            "numbers", spark.range(row_count)
        )
        assert (
            spark.read.csv(str(tmp_path / "numbers" / "csv"), header=True).count()
            == row_count
        )


def test_cleanup_deletes_only_superseded_versions_from_current_run(spark, tmp_path):
    TableStore(spark, tmp_path).write("numbers", spark.range(1))
    store = TableStore(spark, tmp_path)
    for row_count in (2, 3):
        store.write("numbers", spark.range(row_count))
    store.retire_own("numbers")
    assert sorted(
        version_dir.name for version_dir in (tmp_path / "numbers").iterdir()
    ) == ["v000001", "v000003"]


def test_failed_write_preserves_last_committed_version(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    failing_df = spark.range(8).filter(assert_true(col("id") < 7).isNull())
    with pytest.raises(PySparkException):
        store.write("numbers", failing_df)
    assert not store.has("numbers")

    store.write("numbers", spark.range(2))
    with pytest.raises(PySparkException):
        store.write("numbers", failing_df)
    assert collect_sorted_rows(store.read("numbers")) == [(0,), (1,)]


def test_uncommitted_files_are_treated_as_missing_table(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "numbers" / "v000001"))
    with pytest.raises(MissingInputError):
        TableStore(spark, tmp_path).read("numbers")


def test_csv_quotes_only_where_needed(spark, tmp_path):
    rows = [
        (1, " padded "),
        (2, 'say "hi"'),
        (3, "a,b"),
        (4, None),
        (5, ""),
        (6, "back\\slash"),
    ]
    store = TableStore(spark, tmp_path, "csv")
    store.write("texts", make_df(spark, "id int, text string", rows).coalesce(1))
    (part_file,) = list_part_files(store, "texts")
    expected = 'id,text\n1, padded \n2,"say ""hi"""\n3,"a,b"\n4,\n5,""\n6,back\\slash\n'
    assert part_file.read_bytes() == expected.encode()


def test_csv_round_trips_special_characters_in_spark_and_python(spark, tmp_path):
    # Fuzz with random strings built from tokens that CSV parsers often mishandle.
    tokens = [
        '"',
        ",",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "\\",
        "#",
        "\0",
        "é",
        "\ufeff",
        "NA",
        "😀",
    ]
    rng = random.Random(0)
    rows = [
        ("".join(rng.choices(tokens, k=rng.randrange(6))), row_id)
        for row_id in range(5000)
    ]
    store = TableStore(spark, tmp_path, "csv")
    store.write("texts", make_df(spark, "text string, id int", rows))
    assert collect_sorted_rows(store.read_export("texts")) == sorted(rows)

    parsed_rows = []
    for part_file in list_part_files(store, "texts"):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            parsed_rows += [
                (row["text"], int(row["id"])) for row in csv.DictReader(csv_file)
            ]
    assert sorted(parsed_rows) == sorted(rows)


def test_write_logs_row_count_and_unmapped_foreign_keys(spark, tmp_path, caplog):
    fact_df = make_df(
        spark, "year_id long, field_id long", [(1, None), (1, None), (1, 4)]
    )
    with caplog.at_level(logging.INFO, "gapmart"):
        TableStore(spark, tmp_path).write(
            "fact", fact_df, foreign_keys=["year_id", "field_id"]
        )
    assert "fact: 3 rows written" in caplog.text
    assert "2 rows have an unmapped field_id" in caplog.text
    assert "year_id" not in caplog.text


def test_strict_quarantine_raises_only_when_rows_are_rejected(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.quarantine("input", spark.range(0), strict=True)
    with pytest.raises(RejectedRowsError, match="2 rows"):
        store.quarantine("input", spark.range(2), strict=True)
    assert store.read("quarantine_input").count() == 2


def test_reads_manually_maintained_blocklist_from_csv(spark, tmp_path):
    (tmp_path / "blocklist.csv").write_bytes(b'company\r\nAcme \r\n"Smith, Jones"\r\n')
    assert collect_sorted_rows(read_table(spark, tmp_path, "blocklist")) == [
        ("Acme ",),
        ("Smith, Jones",),
    ]


def test_exported_dimension_columns_are_mapped_by_header(spark, tmp_path):
    (tmp_path / "year_lookup.csv").write_text("valore ,id_anno\n2019,1\n2013,2\n")
    years_df = read_table(spark, tmp_path, "year_lookup")
    assert years_df.dtypes == [("year_id", "bigint"), ("year_value", "int")]
    assert collect_sorted_rows(years_df) == [(1, 2019), (2, 2013)]


def test_error_names_missing_table_or_column(spark, tmp_path):
    with pytest.raises(MissingInputError, match="year_lookup"):
        read_table(spark, tmp_path, "year_lookup")
    spark.range(1).toDF("year_id").write.parquet(str(tmp_path / "year_lookup.parquet"))
    with pytest.raises(MissingInputError, match="year_value"):
        read_table(spark, tmp_path, "year_lookup")
