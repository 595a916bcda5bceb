"""End-to-end tests for loading text files into star schemas. All names and figures are synthetic."""

import csv
import io
import random

import pytest

from gapmart.errors import MissingInputError
from gapmart.plans import deliveries
from gapmart.plans.disclosure_star import disclosure_star_load, metric_fact
from gapmart.plans.enrolment_star import enrolment_star_load
from gapmart.plans.indicator_star import indicator_star_load
from gapmart.plans.reports import labour_gap_table
from gapmart.sources import delimited
from gapmart.sources.files import read_lines
from gapmart.sources.store import TableStore
from gapmart.sources.tables import read_table
from gapmart.stars.disclosures import HEADERS
from tests.helpers import make_df, collect_sorted_rows, settings, write_inputs


def deliver(tmp_path, encoding: str, **files: str) -> str:
    delivery_dir = tmp_path / "delivery"
    delivery_dir.mkdir()
    for name, text in files.items():
        (delivery_dir / f"{name}.txt").write_bytes(text.encode(encoding))
    return str(delivery_dir)


def test_read_lines_preserves_order_across_files_and_splits(spark, tmp_path):
    file_lines = {
        name: [f"{name}à{n}\r" for n in range(size)]
        for name, size in [("a", 40), ("b", 900)]
    }
    input_dir = deliver(
        tmp_path,
        "latin-1",
        **{name: "\n".join(text) for name, text in file_lines.items()},
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines = collect_sorted_rows(
            read_lines(spark, input_dir, "latin1"), "line_id", "line_text"
        )
    assert [text for _, text in lines] == file_lines["a"] + file_lines["b"]
    assert len({line_id for line_id, _ in lines}) == len(lines)


def test_read_lines_rejects_missing_files_and_wide_encodings(spark, tmp_path):
    with pytest.raises(MissingInputError):
        read_lines(spark, str(tmp_path / "absent"))
    with pytest.raises(ValueError):
        read_lines(spark, str(tmp_path), "utf-16")


def test_extra_field_check_ignores_quoted_separators(spark):
    texts = ["a;b", "è;ü", '"x;y";z', '"x;y";z;', "x;y;", "x"]
    lines = [(line_id, "file", text) for line_id, text in enumerate(texts)]
    lines = make_df(spark, "line_id long, file_name string, line_text string", lines)
    assert collect_sorted_rows(
        delimited.scan_columns(lines, {"a": ["a"]}), "line_id", "status", "a"
    ) == [
        (1, "ok", "è"),
        (2, "ok", "x;y"),
        (3, "over_long", None),
        (4, "over_long", None),
        (5, "ok", "x"),
    ]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_scan_columns_round_trips_csv_writer_output(spark, quoting):
    rng = random.Random(quoting)
    cells = ["".join(rng.choices('";, x\\', k=rng.randrange(5))) for _ in range(1000)]
    records = [rng.choices(cells, k=3) for _ in range(500)]
    records.append(['";' * 20_000, "", "end"])
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";", quoting=quoting).writerows(
        [["c", "a", "b"], *records]
    )
    lines = [
        (line_id, "file", line)
        for line_id, line in enumerate(buffer.getvalue().split("\n"))
    ]
    parsed_df = delimited.scan_columns(
        make_df(spark, "line_id long, file_name string, line_text string", lines),
        {name: [name] for name in "abc"},
    )
    assert collect_sorted_rows(parsed_df, "line_id", "status", "c", "a", "b") == [
        (line_id, "ok", *[cell or None for cell in record])
        for line_id, record in enumerate(records, 1)
    ]


def test_scan_tolerant_pads_missing_fields_and_skips_lines_with_extra_fields(
    spark, tmp_path
):
    input_dir = deliver(
        tmp_path, "utf-8", dirty='a;"b ";c\n1,2;" n.d."\n4;NA\n6;7;8;9\n'
    )
    cells = collect_sorted_rows(deliveries.scan_tolerant(spark, tmp_path, input_dir))
    assert [cell[2:] for cell in cells] == [
        *[("a", "1"), ("b", "2"), ("c", None)],
        *[("a", "4"), ("b", None), ("c", None)],
    ]


def test_loads_disclosure_star_from_files_with_italian_headers(spark, tmp_path):
    header = ";".join(aliases[0] for aliases in HEADERS["italian"].values())
    records = [
        "Zeta;Steel;;10;N.R.",
        "Blocked ;Banks;North;1;1",
        '"Al;fa";Steel;South;20;5',
    ]
    over_long_line = "Long" + ";" * 16
    input_dir = deliver(
        tmp_path,
        "utf-8-sig",
        good="\r\n".join([header, *records, over_long_line]),
        other="company;men\nBeta;3\n",
    )
    data_dir = write_inputs(tmp_path / "data", blocklist=[{"company": "Blocked "}])
    fact_df = disclosure_star_load(
        spark, data_dir, tmp_path / "out", input_dir, language="italian"
    )
    assert collect_sorted_rows(fact_df) == [
        (1, "men", 1, "Zeta", 2, 3, 10.0, 1),
        (2, "men", 2, "Al;fa", 2, 2, 20.0, 1),
        (3, "women", 2, "Al;fa", 2, 2, 5.0, 1),
    ]
    store = TableStore(spark, tmp_path / "out")
    assert collect_sorted_rows(store.read("region")) == [
        (1, "North"),
        (2, "South"),
        (3, None),
    ]
    assert collect_sorted_rows(store.read("year")) == [(1, 2019)]
    assert store.receipt("disclosure_wide")["rows"] == 2
    assert store.receipt("quality_profile")["rows"] == 18
    assert collect_sorted_rows(
        store.read("quarantine_disclosure_lines"), "reason", "line_text"
    ) == [
        ("missing_column", "Beta;3"),
        ("over_long", over_long_line),
    ]


def test_loads_indicator_star_from_files_with_different_year_columns(spark, tmp_path):
    input_dir = deliver(
        tmp_path,
        "latin-1",
        first="codes\\TIME_PERIOD\t2019 \t2020 \r\nA,TEMP,Y,P,XA\t1.5 b\t: \r\n",
        second="key\t2018\t2019\nA,EMP,Y,P,\t2 d\t3 u\nA,EMP,Y,P,XB,extra\t1\t1\n",
    )
    data_dir = write_inputs(tmp_path / "data", year_lookup=[{"year_value": 2019}])
    fact_df = indicator_star_load(spark, data_dir, tmp_path / "out", input_dir)
    columns = (
        "observation_id",
        "name",
        "geo",
        "measure_id",
        "year",
        "year_id",
        "value",
    )
    assert collect_sorted_rows(fact_df, *columns) == [
        (1, "_EMP_Y_A_P", "", 2, 2018, None, None),
        (2, "XA_TEMP_Y_A_P", "XA", 1, 2019, 1, 1.5),
        (3, "_EMP_Y_A_P", "", 2, 2019, 1, 3.0),
        (4, "XA_TEMP_Y_A_P", "XA", 1, 2020, None, None),
    ]
    store = TableStore(spark, tmp_path / "out")
    assert store.receipt("observation_fact")["unmapped"]["year_id"] == 2
    assert collect_sorted_rows(store.read("quarantine_indicators"), "series_key") == [
        ("A,EMP,Y,P,XB,extra",)
    ]


def test_loads_enrolment_star_from_files_with_schema_drift(spark, tmp_path):
    input_dir = deliver(
        tmp_path,
        "latin-1",
        new="ANNO;AteneoNOME;DESC_FoET2013;SEX;ISC\r\n2018/2019;TOTALE ATENEI;Attività;M;7\r\n",
        old="num_iscritti;Genere;nome_facolta;AteneoNOME;ANNO\n"
        "5; f;Attività;TOTALE ATENEI;2018-19\n"
        "<5;F;Arte;TOTALE ATENEI;2019\n"
        "9;F;Arte;Università;2019\n"
        "9;F;Arte;TOTALE ATENEI;19/20\n",
    )
    fact_df = enrolment_star_load(spark, tmp_path, tmp_path / "out", input_dir)
    assert collect_sorted_rows(fact_df) == [
        (1, 2, 2018, 2, "Attività", 7, 5),
        (2, 1, 2019, 1, "Arte", 0, 0),
    ]
    quarantine_df = TableStore(spark, tmp_path / "out").read("quarantine_enrolments")
    assert collect_sorted_rows(quarantine_df, "reason", "academic_year") == [
        ("unreadable_year", "19/20")
    ]


def test_builds_report_from_imported_files(spark, tmp_path):
    input_dir = deliver(
        tmp_path,
        "latin-1",
        series="key\t2019 \t2020 \nA,EMP,Y,P,XA\t9.5 b\t8 \nA,EMP_PT,Y,P,XA\t-20 \t: \n",
    )
    counts_df = deliveries.import_deliveries(
        spark, tmp_path, tmp_path, indicator_files=input_dir
    )
    assert collect_sorted_rows(counts_df, "table_name", "status", "records") == [
        ("indicators", "ok", 2)
    ]
    report_df = labour_gap_table(spark, tmp_path)
    assert collect_sorted_rows(
        report_df, "geo", "year", "employment_gap", "part_time_gap"
    ) == [
        ("XA", 2019, 9.5, -20.0),
        ("XA", 2020, 8.0, None),
    ]


def test_import_and_direct_load_produce_same_fact_table(spark, odd_data, tmp_path):
    deliveries.import_deliveries(spark, odd_data, tmp_path)
    TableStore(spark, tmp_path).write(
        "blocklist", read_table(spark, odd_data, "blocklist")
    )
    imported_fact_df = metric_fact(spark, tmp_path)
    loaded_fact_df = disclosure_star_load(spark, odd_data)
    assert collect_sorted_rows(imported_fact_df) == collect_sorted_rows(
        loaded_fact_df, *imported_fact_df.columns
    )
