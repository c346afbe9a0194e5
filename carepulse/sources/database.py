"""Partitioned reads from the clinic's relational database over JDBC.

The operational database stays the system of record; analytics jobs copy tables out of it in
parallel. Credentials never appear in code or job arguments: the job names the environment
variables that hold them, and they are read on the driver when the read is declared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Environment variables read when the caller names none.
DEFAULT_USER_ENV = "CLINIC_DB_USER"
DEFAULT_PASSWORD_ENV = "CLINIC_DB_PASSWORD"


def credentials(user_env: str = DEFAULT_USER_ENV,
                password_env: str = DEFAULT_PASSWORD_ENV) -> dict[str, str]:
    """JDBC ``user`` and ``password`` options from the named environment variables."""
    missing = [v for v in (user_env, password_env) if v not in os.environ]
    if missing:
        raise KeyError(f"database credentials not set: {', '.join(missing)}")
    return {"user": os.environ[user_env], "password": os.environ[password_env]}


def jdbc_options(url: str, table: str | None = None, query: str | None = None,
                 partition_column: str | None = None, lower_bound=None, upper_bound=None,
                 num_partitions: int | None = None, fetch_size: int = 10_000,
                 driver: str | None = None, user_env: str = DEFAULT_USER_ENV,
                 password_env: str = DEFAULT_PASSWORD_ENV) -> dict[str, str]:
    """Options of a JDBC read of one table or one query.

    With ``partition_column`` (numeric, date or timestamp) and its bounds, Spark issues
    ``num_partitions`` range queries in parallel, one per task; the bounds only cut the ranges,
    rows outside them still land in the first or last partition. A query cannot be combined with
    partitioning by Spark, so a partitioned read of a query wraps it as a derived table.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    partitioned = partition_column is not None
    if partitioned and (lower_bound is None or upper_bound is None or not num_partitions):
        raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
    opts = {"url": url, "fetchsize": str(fetch_size), **credentials(user_env, password_env)}
    if driver:
        opts["driver"] = driver
    if query is not None and not partitioned:
        opts["query"] = query
    else:
        opts["dbtable"] = table if table is not None else f"({query}) AS source_query"
    if partitioned:
        opts.update(
            partitionColumn=partition_column,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=str(num_partitions),
        )
    return opts


def read_database_table(spark: SparkSession, url: str, table: str | None = None,
                        query: str | None = None, **options) -> DataFrame:
    """Read a table or query from the database, in parallel when a partition column is given.

    ``options`` are those of :func:`jdbc_options`. Filters and column selections on the result
    are pushed into the generated SQL by Spark's JDBC source.
    """
    opts = jdbc_options(url, table=table, query=query, **options)
    return spark.read.format("jdbc").options(**opts).load()
