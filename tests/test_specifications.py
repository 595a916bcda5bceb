"""Tests that every job with a SQL specification returns exactly the same result as that SQL.

On small tables, jobs spend most of their time waiting, so each test class runs several concurrently.
"""

import pytest

from gapmart.catalog import get_all_jobs
from gapmart.session import SparkThreadPool
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    SPECIFICATIONS,
    assert_matches_specification,
    settings,
)

JOBS = get_all_jobs()


@pytest.fixture(scope="class")
def comparisons(request, spark, data_dir):
    """Submit a comparison for each job selected in the requesting class and yield the futures by job name."""

    def check_job(job: str) -> None:
        assert_matches_specification(JOBS[job](spark, data_dir), job, data_dir)

    selected_items = [item for item in request.session.items if item.cls is request.cls]
    jobs = [item.callspec.params["job"] for item in selected_items]
    with settings(spark, request.cls.SETTINGS), SparkThreadPool(spark, 4) as pool:
        yield {job: pool.submit(check_job, job) for job in jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SPECIFICATIONS)
class JobSpecificationTests:
    SETTINGS: dict[str, str] = {}

    def test_matches_sql_specification(self, comparisons, job):
        comparisons[job].result()


class TestOnSampleTables(JobSpecificationTests):
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, sample_data):
        return str(sample_data / "sf0.001")


class TestOnOddRowsWithThePlansOfLargeTables(JobSpecificationTests):
    SETTINGS = {**LARGE_DATA_SETTINGS, "spark.sql.session.timeZone": "Pacific/Auckland"}

    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, odd_data):
        return odd_data


class TestOnEmptyTables(JobSpecificationTests):
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, empty_data):
        return empty_data
