"""Integrity checks find each planted violation and nothing in valid rows."""

from __future__ import annotations

import uuid

from carepulse.operators import integrity
from carepulse.sources.tables import Tables

from .frames import money, table, ts


def _id(n: int) -> str:
    return str(uuid.UUID(int=n))


def _db(spark):
    loc, doc, pat = _id(1), _id(2), _id(3)
    return Tables.of(
        spark,
        clinic_location=table(spark, "clinic_location", [
            {"location_id": loc, "name": "Site A", "address_line1": "1 Main St", "city": "Town",
             "state": "CA", "zip_code": "90000", "timezone": "America/Los_Angeles",
             "is_active": True},
        ]),
        doctor=table(spark, "doctor", [
            {"doctor_id": doc, "first_name": "Ana", "last_name": "Ruiz", "email": "a@x.test",
             "is_active": True, "location_id": loc.upper(), "license_number": "L1"},
            # same email as the first doctor: a unique-key violation
            {"doctor_id": _id(4), "first_name": "Bo", "last_name": "Li", "email": "a@x.test",
             "is_active": True, "location_id": _id(99)},
            # required email missing, malformed id
            {"doctor_id": "not-a-uuid", "first_name": "Cy", "last_name": "Ode", "email": None,
             "is_active": True},
        ]),
        patient=table(spark, "patient", [
            # null sex and null emails are valid
            {"patient_id": pat, "first_name": "Pat", "last_name": "One",
             "date_of_birth": ts("1990-01-01").date(), "sex": None, "email": None},
            {"patient_id": _id(5), "first_name": "Pat", "last_name": "Two",
             "date_of_birth": ts("1990-01-01").date(), "sex": "X", "email": None},
            # the first patient's id again, in upper case
            {"patient_id": pat.upper(), "first_name": "x" * 81, "last_name": "Three",
             "date_of_birth": ts("1990-01-01").date(), "sex": "F"},
        ]),
        appointment=table(spark, "appointment", [
            {"appointment_id": _id(10), "patient_id": pat, "doctor_id": doc, "location_id": loc,
             "room_id": _id(77), "scheduled_at": ts("2025-05-12T16:00:00"), "duration_mins": 30,
             "mode": "telehealth", "status": "completed"},
            {"appointment_id": _id(11), "patient_id": _id(98), "doctor_id": doc,
             "location_id": loc, "scheduled_at": ts("2025-05-12T16:00:00"), "duration_mins": 30,
             "mode": "phone", "status": "done"},
        ]),
        payment=table(spark, "payment", [
            {"payment_id": _id(20), "invoice_id": _id(97), "amount": money("-1"),
             "payment_method": "barter", "payment_date": ts("2025-05-12T16:00:00"), "seq": 1},
        ]),
    )


TABLES = ["clinic_location", "doctor", "patient", "appointment", "payment"]


def test_column_rules(spark):
    got = {(r["table_name"], r["row_key"], r["column_name"], r["rule"])
           for r in integrity.column_violations(_db(spark), TABLES).collect()}
    assert got == {
        ("doctor", "not-a-uuid", "email", "not_null"),
        ("doctor", "not-a-uuid", "doctor_id", "bad_uuid"),
        ("patient", _id(3).upper(), "first_name", "too_long"),
    }


def test_check_rules(spark):
    got = {(r["table_name"], r["row_key"], r["rule"])
           for r in integrity.check_violations(_db(spark), TABLES).collect()}
    assert got == {
        ("patient", _id(5), "patient_sex"),
        ("appointment", _id(10), "telehealth_room"),
        ("appointment", _id(11), "appointment_mode"),
        ("appointment", _id(11), "appointment_status"),
        ("payment", _id(20), "payment_amount"),
        ("payment", _id(20), "payment_method"),
    }


def test_key_rules(spark):
    got = {(r["table_name"], r["key_name"], r["key_value"], r["n_rows"])
           for r in integrity.key_violations(_db(spark), TABLES).collect()}
    assert got == {("doctor", "email", "a@x.test", 2), ("patient", "patient_id", _id(3), 2)}


def test_orphans(spark):
    got = {(r["table_name"], r["row_key"], r["column_name"])
           for r in integrity.orphan_rows(_db(spark), TABLES).collect()}
    assert got == {
        ("doctor", _id(4), "location_id"),
        ("appointment", _id(11), "patient_id"),
    }
