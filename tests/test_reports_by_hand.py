"""Reports and written outputs against rows worked out by hand, over a few made-up visits."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carepulse.operators import revenue, scheduling
from carepulse.sources.snapshots import write_result
from carepulse.sources.tables import Tables
from tests.frames import table, ts


@pytest.fixture(scope="module")
def clinic(spark) -> Tables:
    """Two sites in New York and Los Angeles; 2026-03-02 is a Monday."""
    site = lambda k, name, zone: {"location_id": k, "name": name, "timezone": zone, "is_active": True}
    doctor = lambda k, home, active=True: {"doctor_id": k, "first_name": k, "last_name": "Roe", "location_id": home, "is_active": active, "specialty": "GP"}
    slot = lambda k, site, day, start, end, **more: {"availability_id": k, "doctor_id": "d1", "location_id": site, "day_of_week": day,
                                                     "slot_start": start * 3600, "slot_end": end * 3600, "is_booked": False, "is_blocked": False} | more
    visit = lambda k, site, at, mins, **more: {"appointment_id": k, "patient_id": "p1", "doctor_id": "d1", "location_id": site, "room_id": "r1",
                                               "scheduled_at": ts(at), "duration_mins": mins, "mode": "in_person", "status": "confirmed"} | more
    return Tables.of(
        spark,
        clinic_location=table(spark, "clinic_location", [site("east", "East", "America/New_York"), site("west", "West", "America/Los_Angeles")]),
        room=table(spark, "room", [{"room_id": "r1", "location_id": "east", "room_number": "1A", "is_active": True},
                                   {"room_id": "r2", "location_id": "east", "room_number": "1B", "is_active": True},
                                   {"room_id": "r3", "location_id": "east", "room_number": "1C", "is_active": False}]),
        doctor=table(spark, "doctor", [doctor("d1", "east"), doctor("d2", "east"), doctor("d3", "east"), doctor("d4", "west", False)]),
        patient=table(spark, "patient", [{"patient_id": "p1", "first_name": "Ann", "last_name": "Lee"}]),
        doctor_availability=table(spark, "doctor_availability", [slot("a", "east", 1, 8, 12), slot("b", "east", 1, 13, 16),
                                                                 slot("c", "east", 1, 5, 20, is_blocked=True), slot("d", "east", 2, 9, 10)]),
        appointment=table(spark, "appointment", [
            visit("v1", "east", "2026-03-02T15:00", 90), visit("v2", "east", "2026-03-02T17:00", 30, mode="telehealth", room_id=None),
            visit("v3", "east", "2026-03-02T18:00", 60, status="cancelled"),
            # Tuesday in New York, still Monday in Los Angeles.
            visit("v4", "east", "2026-03-03T05:30", 30)]),
        prescription=table(spark, "prescription", [{"prescription_id": f"{d}{k}", "doctor_id": d} for d, n in (("d1", 2), ("d2", 2), ("d3", 1), ("d4", 5)) for k in range(n)]),
    )


def test_utilization_counts_rooms_and_in_person_minutes(clinic):
    monday = ("East", dt.date(2026, 3, 2), "Monday   ", "08:00 AM", "04:00 PM", 2, Decimal("16.00"), Decimal("1.50"), Decimal("9.4"))
    tuesday = ("East", dt.date(2026, 3, 3), "Tuesday  ", "09:00 AM", "10:00 AM", 2, Decimal("2.00"), Decimal("0.50"), Decimal("25.0"))
    assert [tuple(r) for r in scheduling.clinic_utilization(clinic).collect()] == [monday]
    assert [tuple(r) for r in scheduling.clinic_utilization(clinic, local_days=True).collect()] == [monday, tuesday]


def test_upcoming_visits_are_live_and_later(clinic):
    got = scheduling.upcoming_appointments(clinic, "2026-03-02T15:00:00Z").collect()
    assert [(r.appointment_id, r.patient_name, r.doctor_name, r.location_name, r.room_number) for r in got] == [
        ("v2", "Ann Lee", "d1 Roe", "East", None), ("v4", "Ann Lee", "d1 Roe", "East", "1A")]


def test_top_prescribers_keep_ties_and_leave_out_inactive(clinic):
    got = revenue.top_prescribers(clinic, 2).collect()
    assert sorted((r.location_name, r.doctor_name, r.total_prescriptions, r.location_rank) for r in got) == [("East", "d1 Roe", 2, 1), ("East", "d2 Roe", 2, 1)]


@pytest.mark.parametrize("start, end, dates", [("2026-03-02", "2026-03-16", [2, 9, 16]), ("2026-03-03", "2026-03-08", []), ("2026-03-16", "2026-03-02", [])])
def test_slots_fall_on_every_such_weekday(clinic, start, end, dates):
    got = scheduling.available_slots(clinic, start, end, 4).collect()
    assert sorted(r.calendar_date.day for r in got) == dates


def test_failed_result_leaves_nothing_and_can_be_repeated(spark, tmp_path):
    broken = spark.range(3).select(F.raise_error(F.lit("made to fail")).alias("x"))
    with pytest.raises(Exception, match="made to fail"):
        write_result(broken, f"{tmp_path}/report")
    assert list(tmp_path.iterdir()) == []
    write_result(spark.range(3), f"{tmp_path}/report")
    assert [p.name for p in tmp_path.iterdir()] == ["report"]
