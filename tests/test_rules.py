"""Billing rules, change feeds and deletes on small hand-built tables."""

from __future__ import annotations

import random

import pytest

from carepulse import schema
from carepulse.sources.inserts import conform_inserts

from .frames import money


def _line(lid, visit, service, price, qty=1):
    return {"appointment_service_id": lid, "appointment_id": visit, "service_id": service,
            "quantity": qty, "unit_price": money(price)}


def _invoice(iid, visit, discount="0", tax="0", subtotal="0", total="0", paid="0",
             status="issued"):
    return {"invoice_id": iid, "appointment_id": visit, "patient_id": "p1",
            "subtotal": money(subtotal), "discount": money(discount), "tax": money(tax),
            "total_amount": money(total), "amount_paid": money(paid), "status": status}


@pytest.mark.parametrize("name, given, filled", [
    ("invoice", {"patient_id": "P1"},
     {"patient_id": "p1", "subtotal": money("0"), "amount_paid": money("0"), "status": "draft",
      "issued_at": None}),
    ("room", {"room_number": "7"}, {"capacity": 1, "is_active": True}),
    ("doctor_availability", {"day_of_week": 2}, {"is_booked": False, "is_blocked": False}),
    ("service", {"name": "Checkup"}, {"duration_mins": 30, "base_price": money("0")}),
    ("appointment", {"patient_id": "p1"}, {"mode": "in_person", "status": "scheduled"}),
])
def test_omitted_columns_take_their_defaults(spark, name, given, filled):
    batch = spark.createDataFrame([tuple(given.values())], list(given))
    row = conform_inserts(batch, name, "2026-07-01T00:00:00Z").first().asDict()
    assert {column: row[column] for column in filled} == filled
    assert row["created_at"] is not None and len(row[schema.key_column(name)]) == 36


def _written_to(folder):
    def stage(df):
        df.write.parquet(folder)
        return df.sparkSession.read.parquet(folder)
    return stage
