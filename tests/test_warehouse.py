"""Tests that tables with shared dimensions keep referential integrity across rebuilds."""

import pytest

from gapmart.errors import StaleKeysError
from gapmart.plans import disclosure_star, enrolment_star, indicator_star, warehouse
from gapmart.sources.store import TableStore
from tests.helpers import (
    assert_matches_specification,
    collect_sorted_rows,
    write_inputs,
)


def write_source_extracts(
    data_dir, years: list[int], sector_by_company: dict[str, str]
) -> str:
    total_row = {
        "institution": "TOTALE ATENEI",
        "field": "Law",
        "sex": "F",
        "students": 1,
    }
    return write_inputs(
        data_dir,
        enrolments=[{**total_row, "academic_year": str(year)} for year in years],
        indicators=[{"series_key": "A,EMP,Y,P,XA", "y2015": "7 "}],
        disclosures=[
            {"company": company, "sector": sector, "men": "1"}
            for company, sector in sector_by_company.items()
        ],
    )


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    initial_data_dir = write_source_extracts(
        tmp_path / "first", [2015], {"Daily": "Media"}
    )
    warehouse.warehouse_build(spark, initial_data_dir, tmp_path / "out")
    return TableStore(spark, tmp_path / "out")


@pytest.fixture
def grown(tmp_path) -> str:
    """Write source extracts that add a year and a sector sorting before the stored ones."""
    return write_source_extracts(
        tmp_path / "grown", [2014, 2015], {"Vault": "Banks", "Daily": "Media"}
    )


def test_partial_rebuild_cascades_to_dependent_tables(spark, store, grown):
    warehouse.warehouse_build(spark, grown, store.root, "enrolments")
    year_query = "SELECT year.year FROM observation_fact JOIN year USING (year_id) WHERE value = 7"
    assert collect_sorted_rows(spark.sql(year_query)) == [(2015,)]

    rebuilt_tables = dict(
        warehouse.warehouse_build(spark, grown, store.root, "sector").collect()
    )
    assert list(rebuilt_tables) == ["sector", "company", "metric_fact"]
    company_sectors_df = spark.sql(
        "SELECT company, sector FROM company JOIN sector USING (sector_id)"
    )
    assert collect_sorted_rows(company_sectors_df) == [
        ("Daily", "Media"),
        ("Vault", "Banks"),
    ]
    assert (
        warehouse.warehouse_key_check(spark, grown, store.root)
        .filter("violations > 0")
        .isEmpty()
    )


def test_single_job_can_extend_shared_dimension_but_not_reassign_keys(
    spark, store, grown
):
    for job in (enrolment_star.year_dimension, enrolment_star.enrolment_row_fact):
        with pytest.raises(StaleKeysError, match="observation_fact"):
            job(spark, grown, store.root)
    assert collect_sorted_rows(store.read("year")) == [(1, 2019), (2, 2015)]

    enrolment_star.enrolment_row_fact(spark, grown, store.root, base=store.root)
    assert collect_sorted_rows(store.read("year")) == [(1, 2019), (2, 2015), (3, 2014)]


def test_stale_foreign_keys_are_reported_and_block_downstream_builds(
    spark, store, grown, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(TableStore, "pointing_to", lambda *_: set())
        enrolment_star.year_dimension(spark, grown, store.root)
        members_df = disclosure_star.disclosure_dimensions(spark, grown, store.root)
    assert collect_sorted_rows(members_df.filter("dimension = 'year'")) == [
        ("year", 1, "2019")
    ]

    violations_df = warehouse.warehouse_key_check(spark, grown, store.root).filter(
        "violations > 0"
    )
    assert collect_sorted_rows(
        violations_df, "table_name", "column_name", "dangling_keys", "stale_keys"
    ) == [
        ("company", "sector_id", 0, 1),
        ("enrolment_fact", "year_id", 0, 1),
        ("observation_fact", "year_id", 0, 1),
    ]
    with pytest.raises(StaleKeysError, match="company"):
        warehouse.warehouse_build(spark, grown, store.root, "metric_fact")


def test_loads_share_year_dimension_through_output_directory(spark, odd_data, tmp_path):
    enrolment_star.enrolment_star_load(spark, odd_data, tmp_path)
    statements_df = disclosure_star.disclosure_star_load(
        spark, odd_data, tmp_path, year=2020
    )
    observations_df = indicator_star.observation_fact(spark, odd_data, tmp_path)

    year_by_id = dict(TableStore(spark, tmp_path).read("year").collect())
    assert [
        year_by_id[year_id]
        for (year_id,) in statements_df.select("year_id").distinct().collect()
    ] == [2020]
    observation_year_by_id = dict(
        observations_df.select("year_id", "year").dropna().distinct().collect()
    )
    assert (
        2020 in observation_year_by_id.values()
        and observation_year_by_id.items() <= year_by_id.items()
    )


def test_each_refresh_load_is_idempotent(spark, odd_data, tmp_path):
    warehouse.warehouse_refresh(spark, odd_data, tmp_path)
    for star in warehouse.REFRESHED_STARS:
        facts_df = warehouse.warehouse_refresh(spark, odd_data, tmp_path, [star])
        assert_matches_specification(facts_df, "warehouse_refresh", odd_data)
    store = TableStore(spark, tmp_path)
    assert collect_sorted_rows(store.read_export("year")) == collect_sorted_rows(
        store.read("year")
    )
