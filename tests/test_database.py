"""Tests for the database jobs, using an embedded database."""

import datetime

import pytest
from skyledger.schemas import Table
from skyledger.sources.jdbc import Database, get_configured_database, embedded_database
from tests.rows import airline, airport


@pytest.fixture
def database(spark):
    with embedded_database(spark) as embedded_db:
        yield embedded_db


def test_reads_database_settings_from_session_config(spark, configure):
    assert get_configured_database(spark) is None
    # The URL and credentials are dummy test values.
    for name, value in {
        "url": "jdbc:example",
        "user": "someone",
        "password": "made-up",
        "connections": "4",
    }.items():
        configure(f"spark.skyledger.jdbc.{name}", value)
    configured_db = get_configured_database(spark)
    assert configured_db == Database(
        spark, "jdbc:example", {"user": "someone", "password": "made-up"}, 4, 5000
    )
    assert "made-up" not in repr(configured_db)
