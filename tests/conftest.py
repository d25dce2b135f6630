"""Shared pytest fixtures for the Spark session, temporary folders and test datasets."""

import os
from pathlib import Path

import pytest

from tabforge.frames import create_local_df
from tabforge.session import build_session
from tabforge.sources.storage import Folder
from tests.datasets import Dataset, write_null_copy, write_dirty_copy


def pytest_addoption(parser):
    parser.addoption(
        "--tables", default="sf0.01", help="table folder, relative to TEST_DATA_DIR"
    )


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        # Results must not depend on the session time zone, so test with one far from UTC.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))


@pytest.fixture
def table(spark):
    """Factory that builds a DataFrame from a DDL schema and rows, prepending a 1-based row_id."""

    def build_df(schema, rows):
        rows_with_ids = [(row_id, *row) for row_id, row in enumerate(rows, start=1)]
        return create_local_df(spark, rows_with_ids, f"row_id bigint, {schema}")

    return build_df


@pytest.fixture(scope="session")
def given(spark, pytestconfig, tmp_path_factory):
    """The unmodified input tables."""
    path = Path(os.environ["TEST_DATA_DIR"]) / pytestconfig.getoption("tables")
    return Dataset(spark, path, tmp_path_factory.mktemp("outputs"))


@pytest.fixture(scope="session")
def rough(spark, tmp_path_factory):
    """A small, dirty copy of the tables with extra missing values, duplicates and edge cases."""
    path = tmp_path_factory.mktemp("rough")
    write_dirty_copy(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001", path)
    return Dataset(spark, path, path / "outputs")


@pytest.fixture(scope="session")
def blank(spark, tmp_path_factory):
    """Three rows per source or table, with every nullable column set to null."""
    path = tmp_path_factory.mktemp("blank")
    write_null_copy(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001", path, n_rows=3)
    return Dataset(spark, path, path / "outputs")


@pytest.fixture(scope="session", params=["given", "rough"])
def data(request):
    return request.getfixturevalue(request.param)
