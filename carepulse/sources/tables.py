"""Typed scans of the clinic tables and the bundle that reports read from."""

from __future__ import annotations

from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse import schema

# Stored types a declared type may be read from without loss (stored -> declared).
_COMPATIBLE = {
    (T.TimestampNTZType(), T.TimestampType()),
    (T.ByteType(), T.ShortType()),
    (T.ShortType(), T.IntegerType()),
    (T.IntegerType(), T.LongType()),
}


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def feed_path(root: str, table: str) -> str:
    """Path pattern a file stream reads a table's files from.

    A table is stored either as one Parquet file or as a folder of files; the file stream source
    needs a pattern in both cases, and new files landing beside the first are picked up too.
    """
    return f"{table_path(root, table)}*"


def check_file_schema(stored: T.StructType, table: str) -> None:
    """Fail when a file lacks a declared column or stores one with an incompatible type."""
    have = {f.name: f.dataType for f in stored.fields}
    problems = []
    for col in schema.TABLES[table]:
        if col.name not in have:
            problems.append(f"missing column {col.name}")
        elif have[col.name] != col.dtype and (have[col.name], col.dtype) not in _COMPATIBLE:
            problems.append(
                f"column {col.name} is {have[col.name].simpleString()}, "
                f"declared {col.dtype.simpleString()}"
            )
    if problems:
        raise ValueError(f"table {table}: " + "; ".join(problems))


# With this key in a column's metadata Spark reads a value for files that were written without the column.
_VALUE_WHERE_ABSENT = "EXISTS_DEFAULT"
# Values that no row is expected to hold; the outermost of their types, so that file statistics rule them out.
_UNLIKELY = {
    T.StringType(): "'\U0010FFFD absent'",
    T.ShortType(): "-32768S",
    T.IntegerType(): "-2147483648",
    T.LongType(): "-9223372036854775808",
    schema.MONEY: "cast(-99999999.99 as decimal(10,2))",
    T.DateType(): "date'0001-01-01'",
    T.TimestampType(): "timestamp'0001-01-01 00:00:00'",
}


def check_part_files(spark: SparkSession, root: str, table: str) -> None:
    """Fail when any of a table's files lacks a declared column or stores an incompatible type.

    All footers are merged by a distributed job, which stops at types that differ. A column that only
    some files lack does not show there. So each column is read with an unlikely value in place of
    an absent one, and rows with such a value are looked for: in files that have all columns the
    statistics rule them out, and next to nothing is read. Booleans have no unlikely value; they are
    counted twice, with true and with false where they are absent. A file found in either way is
    judged by its own schema.
    """
    path = table_path(root, table)
    try:
        merged = spark.read.option("mergeSchema", "true").parquet(path).schema
    except (PySparkException, Py4JJavaError) as e:
        if "CANNOT_MERGE_SCHEMAS" not in str(e):
            raise
        raise ValueError(f"table {table}: its files store a column in different types") from e
    check_file_schema(merged, table)
    types = {f.name: f.dataType for f in merged.fields}

    def scan(names: list[str], values: dict[T.DataType, str]) -> DataFrame:
        fields = [T.StructField(n, types[n], True, {_VALUE_WHERE_ABSENT: values[types[n]]}) for n in names]
        return spark.read.schema(T.StructType(fields)).parquet(path)

    names = [n for n in schema.columns(table) if types[n] in _UNLIKELY]
    unlikely = reduce(Column.__or__, [F.col(n) == F.expr(_UNLIKELY[types[n]]) for n in names])
    suspects = scan(names, _UNLIKELY).where(unlikely).select("_metadata.file_path").distinct()
    flags = [n for n in schema.columns(table) if types[n] == T.BooleanType()]
    if flags:
        counts = [scan(flags, {T.BooleanType(): value}).groupBy("_metadata.file_path").agg(*(F.count_if(n).alias(n) for n in flags))
                  for value in ("true", "false")]
        suspects = suspects.unionByName(counts[0].exceptAll(counts[1]).select("file_path"))
    for row in suspects.toLocalIterator():
        check_file_schema(spark.read.parquet(row.file_path).schema, table)


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Scan one table with its declared schema.

    The file footer is checked first (no data is read for that), then the scan is declared with
    the exact schema so that column pruning and filter pushdown reach Parquet.
    """
    path = table_path(root, table)
    stored = spark.read.parquet(path).schema
    check_file_schema(stored, table)
    declared = schema.struct(table)
    have = {f.name: f.dataType for f in stored.fields}
    if all(have[c.name] == c.dtype for c in schema.TABLES[table]):
        return spark.read.schema(declared).parquet(path)
    # Widen compatible columns after a scan in the stored types.
    df = spark.read.parquet(path)
    return df.select([F.col(c.name).cast(c.dtype).alias(c.name) for c in schema.TABLES[table]])


class Tables:
    """The clinic tables of one snapshot, scanned lazily on first use.

    ``db.appointment`` is the typed DataFrame of ``appointment``; ``db["appointment"]`` too.
    A bundle can also be built from DataFrames directly (``Tables.of(...)``) for tests and for
    jobs that pass derived tables on.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, frames: dict | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        return cls(spark, None, frames)

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._frames:
            if self.root is None:
                raise KeyError(f"table {table} was not given")
            self._frames[table] = read_table(self.spark, self.root, table)
        return self._frames[table]

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_") or table not in schema.TABLES:
            raise AttributeError(table)
        return self[table]

    def has(self, table: str) -> bool:
        """Whether the bundle has ``table``; one that reads a folder is taken to be whole."""
        return self.root is not None or table in self._frames

    def replace(self, **frames: DataFrame) -> "Tables":
        """A bundle sharing this one's tables except those given."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.root, merged)


def load_tables(spark: SparkSession, root: str, tables: list[str] | None = None,
                register: bool = True) -> Tables:
    """Scan every table with its declared schema and register each as a temp view for SQL.

    Fails immediately when a file, any part of a table included, lacks a declared column or stores
    an incompatible type.
    """
    db = Tables(spark, root)
    for table in tables or list(schema.TABLES):
        check_part_files(spark, root, table)
        df = db[table]
        if register:
            df.createOrReplaceTempView(table)
    return db


def table_row_counts(db: Tables, tables: list[str] | None = None) -> DataFrame:
    """One row per table: ``table_name`` and ``rows`` read, every copy counted."""
    parts = [
        db[t].agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(t).alias("table_name"), F.col("rows").cast("long")
        )
        for t in tables or list(schema.TABLES)
    ]
    return reduce(DataFrame.unionByName, parts)
