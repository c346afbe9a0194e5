"""Joins to the site and service catalogues.

Sites and services are small catalogues today (a dozen sites, a few dozen services), but nothing
bounds them, so no broadcast is forced. Catalyst estimates each pruned scan from its Parquet file
sizes and broadcasts it only under ``spark.sql.autoBroadcastJoinThreshold``; adaptive execution
re-decides from the runtime size of the shuffled side. Past the threshold the join falls back to
a sort-merge join, whose skewed partitions adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def sites(db, *cols: str) -> DataFrame:
    """The site catalogue, pruned to ``cols``."""
    return db.clinic_location.select(*cols)


def services(db, *cols: str) -> DataFrame:
    """The service catalogue, pruned to ``cols``."""
    return db.service.select(*cols)
