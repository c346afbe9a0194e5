"""Clinic operations and billing analytics on Spark DataFrames.

Scheduling, utilisation and revenue reports, billing rules (invoice totals, payment admission,
settlement), data-integrity checks and change-feed jobs over the clinic tables, in batch and with
Structured Streaming. Everything is a function from DataFrames to DataFrames; see ``README.md``.
"""

__all__ = ["schema", "session"]
