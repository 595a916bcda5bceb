"""Tests for the command-line interface."""

from gapmart.catalog import get_all_jobs
from gapmart.cli import build_parser, main
from gapmart.sources.store import TableStore
from tests.helpers import collect_sorted_rows


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in get_all_jobs())


def test_passes_options_to_job_and_saves_result(spark, odd_data, tmp_path, capsys):
    options = [
        "--sectors",
        "Steel",
        "Èrba",
        "--quota",
        "101",
        "--save-to",
        str(tmp_path),
    ]
    assert main(["board_quota_compliance", odd_data, *options, "--save-as", "csv"]) == 0
    saved_df = TableStore(spark, tmp_path).read("board_quota_compliance")
    assert collect_sorted_rows(saved_df, "sector", "at_quota") == [
        ("Steel", 0),
        ("Èrba", 0),
    ]
    assert "quota_share" in capsys.readouterr().out


def test_expected_error_prints_message_and_returns_nonzero_exit_code(
    spark, odd_data, capsys
):
    assert main(["year_dimension", odd_data, "--strict"]) == 1
    assert "cannot be used" in capsys.readouterr().err
