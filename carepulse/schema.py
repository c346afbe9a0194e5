"""Declared schema of the clinic tables, kept as data.

Each table is a list of :class:`Column` specs in storage order. From them we derive the Spark
``StructType`` used for every scan, the column rules checked by the integrity jobs (required
columns, declared text lengths, UUID columns), the primary and unique keys and the foreign keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
# Sums of money and derived amounts are returned with this type.
AMOUNT = T.DecimalType(20, 2)


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    required: bool = False
    length: int | None = None
    uuid: bool = False


def _uuid(name: str, required: bool = True) -> Column:
    return Column(name, T.StringType(), required=required, uuid=True)


def _text(name: str, length: int | None = None, required: bool = False) -> Column:
    return Column(name, T.StringType(), required=required, length=length)


def _col(name: str, dtype: T.DataType, required: bool = False) -> Column:
    return Column(name, dtype, required=required)


_TS = T.TimestampType()
_CREATED = _col("created_at", _TS, True)

TABLES: dict[str, list[Column]] = {
    "clinic_location": [
        _uuid("location_id"),
        _text("name", 120, True),
        _text("address_line1", 160, True),
        _text("address_line2", 160),
        _text("city", 80, True),
        _text("state", 2, True),
        _text("zip_code", 10, True),
        _text("phone", 20),
        _text("email", 120),
        _text("timezone", 60, True),
        _col("is_active", T.BooleanType(), True),
        _CREATED,
    ],
    "service": [
        _uuid("service_id"),
        _text("name", 120, True),
        _text("description"),
        _text("service_type", 60, True),
        _col("duration_mins", T.ShortType(), True),
        _col("base_price", MONEY, True),
        _text("cpt_code", 10),
        _col("is_active", T.BooleanType(), True),
        _CREATED,
    ],
    "room": [
        _uuid("room_id"),
        _uuid("location_id"),
        _text("room_number", 20, True),
        _text("room_type", 60, True),
        _col("capacity", T.ShortType(), True),
        _col("is_active", T.BooleanType(), True),
        _CREATED,
    ],
    "doctor": [
        _uuid("doctor_id"),
        _text("first_name", 80, True),
        _text("last_name", 80, True),
        _text("specialty", 120),
        _text("license_number", 60),
        _text("email", 256, True),
        _text("phone", 20),
        _uuid("location_id", required=False),
        _col("is_active", T.BooleanType(), True),
        _CREATED,
    ],
    "doctor_availability": [
        _uuid("availability_id"),
        _uuid("doctor_id"),
        _uuid("location_id"),
        _col("day_of_week", T.ShortType(), True),
        _col("slot_start", T.IntegerType(), True),
        _col("slot_end", T.IntegerType(), True),
        _col("slot_date", T.DateType()),
        _col("is_booked", T.BooleanType(), True),
        _col("is_blocked", T.BooleanType(), True),
        _CREATED,
    ],
    "patient": [
        _uuid("patient_id"),
        _text("first_name", 80, True),
        _text("last_name", 80, True),
        _col("date_of_birth", T.DateType(), True),
        _text("sex", 1),
        _text("email", 256),
        _text("phone", 20),
        _text("address_line1", 160),
        _text("address_line2", 160),
        _text("city", 80),
        _text("state", 2),
        _text("zip_code", 10),
        _text("insurance_provider", 120),
        _text("insurance_member_id", 60),
        _text("insurance_group_id", 60),
        _CREATED,
    ],
    "appointment": [
        _uuid("appointment_id"),
        _uuid("patient_id"),
        _uuid("doctor_id"),
        _uuid("location_id"),
        _uuid("room_id", required=False),
        _col("scheduled_at", _TS, True),
        _col("duration_mins", T.ShortType(), True),
        _text("mode", 20, True),
        _text("status", 30, True),
        _text("telehealth_url"),
        _text("chief_complaint"),
        _text("notes"),
        _CREATED,
    ],
    "appointment_service": [
        _uuid("appointment_service_id"),
        _uuid("appointment_id"),
        _uuid("service_id"),
        _col("quantity", T.ShortType(), True),
        _col("unit_price", MONEY, True),
        _text("notes"),
        _CREATED,
    ],
    "prescription": [
        _uuid("prescription_id"),
        _uuid("patient_id"),
        _uuid("doctor_id"),
        _uuid("appointment_id", required=False),
        _text("medication_name", 160, True),
        _text("dosage", 80, True),
        _text("frequency", 80, True),
        _text("route", 60),
        _text("quantity", 40),
        _col("refills", T.ShortType(), True),
        _text("instructions"),
        _col("issued_at", _TS, True),
        _col("expires_at", _TS),
        _col("is_active", T.BooleanType(), True),
        _CREATED,
    ],
    "invoice": [
        _uuid("invoice_id"),
        _uuid("appointment_id"),
        _uuid("patient_id"),
        _col("subtotal", MONEY, True),
        _col("discount", MONEY, True),
        _col("tax", MONEY, True),
        _col("total_amount", MONEY, True),
        _col("amount_paid", MONEY, True),
        _text("status", 30, True),
        _col("issued_at", _TS),
        _col("due_date", T.DateType()),
        _text("notes"),
        _CREATED,
    ],
    "payment": [
        _uuid("payment_id"),
        _uuid("invoice_id"),
        _col("amount", MONEY, True),
        _text("payment_method", 40, True),
        _col("payment_date", _TS, True),
        _text("transaction_ref", 120),
        _text("notes"),
        _CREATED,
        # Arrival order of the payment feed; not a column of the clinic schema itself.
        _col("seq", T.LongType()),
    ],
    "lab_order": [
        _uuid("lab_order_id"),
        _uuid("patient_id"),
        _uuid("doctor_id"),
        _uuid("appointment_id", required=False),
        _text("test_name", 160, True),
        _text("test_code", 100),
        _text("priority", 20, True),
        _text("status", 30, True),
        _col("ordered_at", _TS, True),
        _col("resulted_at", _TS),
        _text("result_summary"),
        _text("result_document_url"),
        _text("notes"),
        _CREATED,
    ],
    "insurance_claim": [
        _uuid("claim_id"),
        _uuid("invoice_id"),
        _uuid("patient_id"),
        _text("payer_name", 120, True),
        _text("payer_id", 60),
        _text("member_id", 60, True),
        _text("group_id", 60),
        _text("claim_number", 80),
        _col("submitted_at", _TS),
        _col("adjudicated_at", _TS),
        _text("status", 40, True),
        _col("approved_amount", MONEY),
        _col("denied_amount", MONEY),
        _text("denial_reason"),
        _text("notes"),
        _CREATED,
    ],
    "feedback": [
        _uuid("feedback_id"),
        _uuid("patient_id"),
        _uuid("appointment_id"),
        _uuid("doctor_id", required=False),
        _col("rating", T.ShortType(), True),
        _text("comment"),
        _col("is_anonymous", T.BooleanType(), True),
        _uuid("reviewed_by", required=False),
        _col("reviewed_at", _TS),
        _text("review_notes"),
        _CREATED,
    ],
    # A feed of changes to appointment_service; ``op`` is insert, update or delete.
    "line_change": [
        _col("seq", T.LongType()),
        _col("op", T.StringType()),
        Column("appointment_service_id", T.StringType()),
        Column("appointment_id", T.StringType()),
        Column("service_id", T.StringType()),
        _col("quantity", T.ShortType()),
        _col("unit_price", MONEY),
        _text("notes"),
        _col("changed_at", _TS),
    ],
}

# Records of care that arrive apart from visits and bills, and are checked when they are taken in.
CARE_RECORD_TABLES = ["lab_order", "insurance_claim", "feedback"]
# The eleven tables of scheduling and billing (line_change is a feed, not a table of the schema).
CLINIC_TABLES = [t for t in TABLES if t not in ("line_change", *CARE_RECORD_TABLES)]
# What a snapshot of scheduling and billing holds: its tables and the feed not applied to them yet.
SNAPSHOT_TABLES = [*CLINIC_TABLES, "line_change"]


def struct(table: str) -> T.StructType:
    """The declared Spark schema of ``table``."""
    return T.StructType([T.StructField(c.name, c.dtype, True) for c in TABLES[table]])


def columns(table: str) -> list[str]:
    return [c.name for c in TABLES[table]]


def key_column(table: str) -> str:
    """The first column, which is the primary key (or the feed's sequence number)."""
    return TABLES[table][0].name


# Unique keys besides the primary key: (table, columns).
UNIQUE_KEYS: list[tuple[str, tuple[str, ...]]] = [
    ("room", ("location_id", "room_number")),
    ("patient", ("email",)),
    ("doctor", ("license_number",)),
    ("doctor", ("email",)),
    ("appointment_service", ("appointment_id", "service_id")),
    ("feedback", ("patient_id", "appointment_id")),
]

# Foreign keys: (child table, child column, parent table, on delete) where on delete is
# "cascade", "restrict" or "set_null". The parent column is always the parent's primary key.
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("room", "location_id", "clinic_location", "cascade"),
    ("doctor", "location_id", "clinic_location", "set_null"),
    ("doctor_availability", "doctor_id", "doctor", "cascade"),
    ("doctor_availability", "location_id", "clinic_location", "cascade"),
    ("appointment", "patient_id", "patient", "restrict"),
    ("appointment", "doctor_id", "doctor", "restrict"),
    ("appointment", "location_id", "clinic_location", "restrict"),
    ("appointment", "room_id", "room", "set_null"),
    ("appointment_service", "appointment_id", "appointment", "cascade"),
    ("appointment_service", "service_id", "service", "restrict"),
    ("prescription", "patient_id", "patient", "restrict"),
    ("prescription", "doctor_id", "doctor", "restrict"),
    ("prescription", "appointment_id", "appointment", "set_null"),
    ("invoice", "appointment_id", "appointment", "restrict"),
    ("invoice", "patient_id", "patient", "restrict"),
    ("payment", "invoice_id", "invoice", "restrict"),
    ("lab_order", "patient_id", "patient", "restrict"),
    ("lab_order", "doctor_id", "doctor", "restrict"),
    ("lab_order", "appointment_id", "appointment", "set_null"),
    ("insurance_claim", "invoice_id", "invoice", "restrict"),
    ("insurance_claim", "patient_id", "patient", "restrict"),
    ("feedback", "patient_id", "patient", "restrict"),
    ("feedback", "appointment_id", "appointment", "cascade"),
    ("feedback", "doctor_id", "doctor", "set_null"),
    ("feedback", "reviewed_by", "doctor", "set_null"),
]
# Tables whose rows may be delivered more than once, as identical copies.
TABLES_WITH_COPIES = ["payment", "lab_order"]

# Value domains of the coded columns, as the schema's CHECK rules state them.
APPOINTMENT_MODES = ["in_person", "telehealth"]
APPOINTMENT_STATUSES = ["scheduled", "confirmed", "in_progress", "completed", "cancelled", "no_show"]
INVOICE_STATUSES = ["draft", "issued", "partially_paid", "paid", "voided", "collections"]
PAYMENT_METHODS = ["cash", "credit_card", "debit_card", "check", "insurance", "ach", "other", "refund"]
# Methods that add to the amount paid; "refund" subtracts.
PAYING_METHODS = ["cash", "credit_card", "debit_card", "check", "insurance", "ach", "other"]
PATIENT_SEXES = ["M", "F"]
# Statuses that make a visit not "live" for scheduling and revenue reports.
NOT_LIVE_STATUSES = ["cancelled", "no_show"]
# Invoice statuses whose amount paid and status are frozen by settlement.
FROZEN_INVOICE_STATUSES = ["voided", "collections"]

LAB_PRIORITIES = ["routine", "urgent", "stat"]
LAB_STATUSES = ["ordered", "specimen_collected", "in_progress", "resulted", "cancelled"]
CLAIM_STATUSES = ["pending", "submitted", "acknowledged", "approved", "denied", "appealed", "paid", "void"]

# The moment of an insert, as a default.
NOW = "now"
# Declared defaults of columns that an insert may omit; ``created_at`` is NOW in every table.
DEFAULTS: dict[str, dict[str, object]] = {
    "clinic_location": {"timezone": "America/Los_Angeles", "is_active": True},
    "service": {"duration_mins": 30, "base_price": 0, "is_active": True},
    "room": {"capacity": 1, "is_active": True},
    "doctor": {"is_active": True},
    "doctor_availability": {"is_booked": False, "is_blocked": False},
    "patient": {},
    "appointment": {"duration_mins": 30, "mode": "in_person", "status": "scheduled"},
    "appointment_service": {"quantity": 1},
    "prescription": {"refills": 0, "issued_at": NOW, "is_active": True},
    "lab_order": {"priority": "routine", "status": "ordered", "ordered_at": NOW},
    "invoice": {"subtotal": 0, "discount": 0, "tax": 0, "total_amount": 0, "amount_paid": 0, "status": "draft"},
    "payment": {"payment_date": NOW},
    "insurance_claim": {"status": "pending"},
    "feedback": {"is_anonymous": False},
}


def defaults(table: str) -> dict[str, object]:
    """Default values of ``table``'s columns, the time of recording included."""
    return {**DEFAULTS[table], "created_at": NOW}
