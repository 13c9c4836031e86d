"""Shared fixtures: a local SparkSession and the test input and output directories."""

from __future__ import annotations

import pytest

from leadsieve.session import build_session
from leadsieve.sources.location import Location
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    """Return an empty output location."""
    return Location(spark, str(tmp_path / "out"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return a directory of small raw tables with nulls, duplicates and irregular spellings."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a directory of empty raw tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))
