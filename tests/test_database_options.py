"""JDBC read options: credentials come from the environment, partitioning is all or nothing."""

from __future__ import annotations

import pytest

from carepulse.sources import database


@pytest.fixture
def creds(monkeypatch):
    # made-up credentials for the test
    monkeypatch.setenv("TEST_DB_USER", "reporter")
    monkeypatch.setenv("TEST_DB_PASSWORD", "not-a-real-secret")
    return {"user_env": "TEST_DB_USER", "password_env": "TEST_DB_PASSWORD"}


def test_partitioned_table_read(creds):
    opts = database.jdbc_options("jdbc:postgresql://db/clinic", table="appointment",
                                 partition_column="scheduled_at", lower_bound="2024-01-01",
                                 upper_bound="2027-01-01", num_partitions=64, **creds)
    assert opts["dbtable"] == "appointment"
    assert (opts["partitionColumn"], opts["numPartitions"]) == ("scheduled_at", "64")
    assert (opts["user"], opts["password"]) == ("reporter", "not-a-real-secret")


def test_query_read_partitioned_and_not(creds):
    plain = database.jdbc_options("jdbc:x", query="SELECT 1 AS n", **creds)
    assert plain["query"] == "SELECT 1 AS n" and "dbtable" not in plain
    split = database.jdbc_options("jdbc:x", query="SELECT n FROM t", partition_column="n",
                                  lower_bound=0, upper_bound=100, num_partitions=4, **creds)
    assert split["dbtable"] == "(SELECT n FROM t) AS source_query" and "query" not in split


def test_refuses_incomplete_requests(creds, monkeypatch):
    with pytest.raises(ValueError):
        database.jdbc_options("jdbc:x", table="t", query="SELECT 1", **creds)
    with pytest.raises(ValueError):
        database.jdbc_options("jdbc:x", table="t", partition_column="n", **creds)
    monkeypatch.delenv("TEST_DB_PASSWORD")
    with pytest.raises(KeyError):
        database.jdbc_options("jdbc:x", table="t", **creds)
