"""Data-integrity checks of the clinic tables against the declared schema.

Spark does not enforce NOT NULL, lengths, CHECK rules or keys on Parquet tables, so each is a
job that reports violating rows. Column and check rules need one scan per table; key and
foreign-key rules one shuffle per key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse import schema
from carepulse.functions import columns as C

# Canonical 8-4-4-4-12 hexadecimal UUID text, case ignored.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def check_rules() -> dict[str, list[tuple[str, Column]]]:
    """CHECK rules per table: (rule name, test). A rule whose test is null passes."""
    return {
        "patient": [
            ("patient_sex", F.col("sex").isin(*schema.PATIENT_SEXES)),
        ],
        "doctor_availability": [
            ("slot_weekday", F.col("day_of_week").between(0, 6)),
            ("slot_order", F.col("slot_end") > F.col("slot_start")),
        ],
        "appointment": [
            ("appointment_mode", F.col("mode").isin(*schema.APPOINTMENT_MODES)),
            ("appointment_status", F.col("status").isin(*schema.APPOINTMENT_STATUSES)),
            ("telehealth_room", (F.col("mode") != "telehealth") | F.col("room_id").isNull()),
        ],
        "invoice": [
            ("invoice_status", F.col("status").isin(*schema.INVOICE_STATUSES)),
            ("invoice_total", F.col("total_amount") >= 0),
            ("invoice_discount", F.col("discount") >= 0),
            ("invoice_tax", F.col("tax") >= 0),
        ],
        "payment": [
            ("payment_amount", F.col("amount") > 0),
            ("payment_method", F.col("payment_method").isin(*schema.PAYMENT_METHODS)),
        ],
        "lab_order": [
            ("lab_priority", F.col("priority").isin(*schema.LAB_PRIORITIES)),
            ("lab_status", F.col("status").isin(*schema.LAB_STATUSES)),
        ],
        "insurance_claim": [
            ("claim_status", F.col("status").isin(*schema.CLAIM_STATUSES)),
        ],
        "feedback": [
            ("feedback_rating", F.col("rating").between(1, 5)),
        ],
    }


def _explode_findings(df: DataFrame, table: str, findings: list[Column]) -> DataFrame:
    key = schema.key_column(table)
    if not findings:
        return df.sparkSession.createDataFrame(
            [], "table_name string, row_key string, column_name string, rule string"
        )
    return (
        df.select(F.col(key).cast("string").alias("row_key"),
                  F.explode(F.array_compact(F.array(*findings))).alias("f"))
        .select(F.lit(table).alias("table_name"), "row_key",
                F.col("f.column_name").alias("column_name"), F.col("f.rule").alias("rule"))
    )


def column_findings(df: DataFrame, table: str) -> DataFrame:
    """Column-rule violations of one table: not_null, too_long and bad_uuid (one scan)."""
    findings = []
    for col in schema.TABLES[table]:
        if col.name not in df.columns:
            continue
        c = F.col(col.name)
        if col.required:
            findings.append(F.when(c.isNull(), F.struct(F.lit(col.name).alias("column_name"),
                                                        F.lit("not_null").alias("rule"))))
        if col.length is not None:
            findings.append(F.when(F.length(c) > col.length,
                                   F.struct(F.lit(col.name).alias("column_name"),
                                            F.lit("too_long").alias("rule"))))
        if col.uuid:
            findings.append(F.when(c.isNotNull() & ~c.rlike(UUID_PATTERN),
                                   F.struct(F.lit(col.name).alias("column_name"),
                                            F.lit("bad_uuid").alias("rule"))))
    return _explode_findings(df, table, findings)


def column_violations(db, tables: list[str] | None = None) -> DataFrame:
    """Values breaking the declared column rules, one row per (table, row, column, rule)."""
    parts = [column_findings(db[t], t) for t in tables or schema.CLINIC_TABLES]
    return reduce(DataFrame.unionByName, parts).distinct()


def check_findings(df: DataFrame, table: str) -> DataFrame:
    rules = check_rules().get(table, [])
    findings = [
        F.when(~F.coalesce(test, F.lit(True)),
               F.struct(F.lit("").alias("column_name"), F.lit(name).alias("rule")))
        for name, test in rules
    ]
    return _explode_findings(df, table, findings).drop("column_name")


def check_violations(db, tables: list[str] | None = None) -> DataFrame:
    """Rows breaking the schema's CHECK rules, one row per (table, row, rule)."""
    parts = [check_findings(db[t], t) for t in tables or schema.CLINIC_TABLES if t in check_rules()]
    return reduce(DataFrame.unionByName, parts).distinct()


def _key_part(table: str, col: str) -> Column:
    spec = {c.name: c for c in schema.TABLES[table]}[col]
    return C.uuid_key(col) if spec.uuid else F.col(col)


def table_keys(table: str) -> list[tuple[str, ...]]:
    """The primary key and unique keys of ``table``."""
    return [(schema.key_column(table),)] + [k for t, k in schema.UNIQUE_KEYS if t == table]


def key_violations(db, tables: list[str] | None = None) -> DataFrame:
    """Primary and unique key values held by two or more rows, identical copies included.

    UUID parts compare ignoring case; a key with a null part never collides.
    """
    parts = []
    for table in tables or schema.CLINIC_TABLES:
        for key in table_keys(table):
            df = db[table]
            vals = [_key_part(table, c) for c in key]
            nonnull = reduce(lambda a, b: a & b, [v.isNotNull() for v in vals])
            parts.append(
                df.filter(nonnull)
                .groupBy(F.concat_ws("|", *vals).alias("key_value"))
                .agg(F.count(F.lit(1)).alias("n_rows"))
                .filter(F.col("n_rows") > 1)
                .select(F.lit(table).alias("table_name"), F.lit(",".join(key)).alias("key_name"),
                        "key_value", F.col("n_rows").cast("long"))
            )
    return reduce(DataFrame.unionByName, parts)


def orphan_rows(db, tables: list[str] | None = None) -> DataFrame:
    """Non-null foreign keys of ``tables`` whose parent row does not exist, over every relation.

    Ids compare ignoring case. Each relation is an anti join of the child's non-null key
    against the parent's distinct keys.
    """
    wanted = set(tables or schema.CLINIC_TABLES)
    parts = []
    for child, col, parent, _ in schema.FOREIGN_KEYS:
        if child not in wanted or not db.has(parent):
            continue
        parents = db[parent].select(C.uuid_key(schema.key_column(parent)).alias("_pk")).distinct()
        kids = db[child].filter(F.col(col).isNotNull()).select(
            F.col(schema.key_column(child)).cast("string").alias("row_key"),
            C.uuid_key(col).alias("_fk"),
        )
        parts.append(
            kids.join(parents, kids["_fk"] == parents["_pk"], "left_anti").select(
                F.lit(child).alias("table_name"), "row_key", F.lit(col).alias("column_name")
            )
        )
    return reduce(DataFrame.unionByName, parts).distinct()


def care_record_findings(db) -> DataFrame:
    """Rules that lab orders, insurance claims and ratings break: ``table_name, row_key, rule``.

    Besides the CHECK rules and the references to other tables (``orphan_<column>``), a visit may
    be rated once: ``repeated_rating`` marks every rating of a visit by a patient after the first
    one that breaks no other rule. A rating that is refused therefore never stands in the way of a
    later, good one. "First" goes by ``created_at``, then by id.
    """
    tables = schema.CARE_RECORD_TABLES
    orphans = orphan_rows(db, tables).select("table_name", "row_key", F.concat(F.lit("orphan_"), "column_name").alias("rule"))
    found = check_violations(db, tables).unionByName(orphans)

    ratings = db.feedback.select(
        F.col("feedback_id").alias("row_key"), C.uuid_key("patient_id").alias("patient"), C.uuid_key("appointment_id").alias("visit"),
        F.struct("created_at", C.uuid_key("feedback_id").alias("id")).alias("place"))
    refused = found.where(F.col("table_name") == "feedback").select("row_key").distinct()
    first = ratings.join(refused, "row_key", "left_anti").groupBy("patient", "visit").agg(F.min("place").alias("first"))
    repeated = ratings.join(first, ["patient", "visit"]).where(F.col("place") > F.col("first"))
    return found.unionByName(repeated.select(F.lit("feedback").alias("table_name"), "row_key", F.lit("repeated_rating").alias("rule")).distinct())
