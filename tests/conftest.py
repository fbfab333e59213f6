"""Shared fixtures for the Spark session and source table directories."""

from __future__ import annotations

import os

import pytest

from playledger.operators.validation import Masters
from playledger.schemas import SUBSCRIBERS, TITLES
from playledger.session import local_session
from tests.awkward_tables import generate_edge_case_rows, write_tables
from tests.rows import create_df, subscriber, title


@pytest.fixture(scope="session")
def spark():
    """A session in a time zone with a half-hour offset and DST, which must not affect results."""
    config = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "4",
    }
    session = local_session(8, config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables():
    """Three months of realistic logs for a thousand subscribers."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    """A few days of edge-case data: ties, gaps, nulls, hot keys and unusual strings."""
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    """Source tables that are empty except for the master data."""
    rows_by_table = {"subscribers": [subscriber("ann")], "titles": [title("drama")]}
    return write_tables(tmp_path_factory.mktemp("empty"), rows_by_table)


@pytest.fixture(scope="session")
def masters(spark):
    """Subscriber and title master data referenced by hand-written test events."""
    customers = [subscriber(customer_id) for customer_id in ("ann", "bob", "cai")]
    catalog = [
        title("drama"),
        title("comedy", category="Comedy", duration_minutes=1000),
        title("teaser", duration_minutes=0),
    ]
    return Masters(
        create_df(spark, SUBSCRIBERS.schema, customers),
        create_df(spark, TITLES.schema, catalog),
    )


@pytest.fixture
def settings(spark):
    """Override Spark config for one test and restore it afterwards."""
    original_config = {}

    def set_config(overrides):
        for key, value in overrides.items():
            original_config.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_config
    set_config(dict(original_config))
