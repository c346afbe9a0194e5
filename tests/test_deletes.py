"""Deletes along the key graph on a small clinic made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carepulse import schema
from carepulse.operators import deletes, integrity
from carepulse.sources.tables import Tables

from .frames import table


@pytest.fixture
def clinic(spark) -> Tables:
    """Two sites: the first has a visited room and is named by a visit elsewhere; nobody visits the second."""
    rows = {
        "clinic_location": [{"location_id": k} for k in ("site1", "site2")],
        "room": [{"room_id": "r1", "location_id": "site1"}, {"room_id": "r2", "location_id": "SITE2"}, {"room_id": "r3", "location_id": "site2"}],
        "doctor": [{"doctor_id": "d1", "location_id": "site2"}, {"doctor_id": "d2", "location_id": "site2"}, {"doctor_id": "d3", "location_id": "site1"}],
        "doctor_availability": [{"availability_id": "s1", "doctor_id": "d2", "location_id": "site2"}, {"availability_id": "s2", "doctor_id": "d1", "location_id": "site1"}],
        "service": [{"service_id": "x1"}],
        "patient": [{"patient_id": "p1"}],
        "appointment": [{"appointment_id": f"a{k}", "patient_id": "p1", "doctor_id": "d1", "location_id": "site1", "room_id": room}
                        for k, room in enumerate(["R2", "r2", "r3", "r1", None])],
        "appointment_service": [{"appointment_service_id": "l1", "appointment_id": "a1", "service_id": "x1"}],
        "prescription": [],
        "lab_order": [{"lab_order_id": "o1", "patient_id": "p1", "doctor_id": "d3", "appointment_id": "a1"}] * 2,
        "feedback": [{"feedback_id": "f1", "patient_id": "p1", "appointment_id": "a1", "doctor_id": "d2", "reviewed_by": "D2"}],
        "invoice": [{"invoice_id": "i1", "appointment_id": "a0", "patient_id": "p1"}],
        "payment": [],
        "insurance_claim": [],
    }
    return Tables.of(spark, **{name: table(spark, name, own) for name, own in rows.items()})


def deleted(db: Tables, folder, **requests: list[str]):
    """Report rows and the whole clinic after the delete."""
    frames = {t: db[t].where(F.col(schema.key_column(t)).isin(keys)) for t, keys in requests.items()}
    outcomes, effects, new = deletes.delete_rows(db, frames, str(folder / "run"))
    cleared = F.col("cleared_column").isNotNull()
    report = deletes.effect_counts(outcomes, effects, rows=~cleared, values=cleared)
    return {tuple(r) for r in report.collect()}, db.replace(**new)


def test_deleting_a_site_reaches_the_visits_in_its_rooms(clinic, tmp_path):
    report, after = deleted(clinic, tmp_path, clinic_location=["site1", "site2"])
    # Two rooms and a slot go; two doctors lose their site and three visits their room.
    assert report == {("clinic_location", "site1", "refused", 0, 0), ("clinic_location", "site2", "deleted", 3, 5)}
    assert {r.appointment_id: r.room_id for r in after.appointment.collect()} == {"a0": None, "a1": None, "a2": None, "a3": "r1", "a4": None}
    assert [r.room_id for r in after.room.collect()] == ["r1"]
    assert integrity.orphan_rows(after, list(schema.DEFAULTS)).isEmpty()


def test_each_request_is_counted_as_if_it_were_alone(clinic, tmp_path):
    report, after = deleted(clinic, tmp_path, clinic_location=["site2"], room=["r2"], doctor=["d1", "d2", "d3"], service=["x1"])
    assert report == {
        ("clinic_location", "site2", "deleted", 3, 5), ("room", "r2", "deleted", 0, 2),
        ("doctor", "d1", "refused", 0, 0),  # has visits
        ("doctor", "d2", "deleted", 1, 2),  # a slot goes; a rating named the doctor twice
        ("doctor", "d3", "refused", 0, 0),  # has a lab order
        ("service", "x1", "refused", 0, 0),
    }
    assert integrity.orphan_rows(after, list(schema.DEFAULTS)).isEmpty()


def test_deleting_visits_takes_lines_and_ratings_and_clears_orders(clinic, tmp_path):
    report, after = deleted(clinic, tmp_path, appointment=["a0", "a1"])
    # The lab order was delivered twice and counts once.
    assert report == {("appointment", "a0", "refused", 0, 0), ("appointment", "a1", "deleted", 2, 1)}
    assert after.appointment_service.isEmpty() and after.feedback.isEmpty()
    assert [r.appointment_id for r in after.lab_order.collect()] == [None, None]
    assert after.appointment.count() == 4
