"""Reports over a small clinic, against rows worked out by hand from its visits and payments."""

from __future__ import annotations

import datetime as dt

import pytest

from carepulse.operators import  scheduling
from tests.frames import table
from tests.small_clinic import small_clinic

AS_OF = "2025-06-15T12:00:00Z"
EVERYONE = ["s1, s4, s5", "s3", "s2, s6, s8", "s3, s9", "s10", "s1, s5, s7", None, None, None, "s2, s5"]
BALANCES = {"p3": 62, "p5": 115, "p6": 97, "p10": 55}


@pytest.fixture(scope="module")
def clinic(spark):
    return small_clinic(spark)


def plain(value):
    return value if value is None or isinstance(value, (str, dt.date)) else round(float(value), 6)


def slots(df) -> set[tuple]:
    return {(r.availability_id, r.calendar_date.isoformat()) for r in df.collect()}


def test_open_slots_fall_on_their_weekdays(clinic):
    week = ("2024-01-01", "2024-01-07")  # a Monday to a Sunday
    of_d1 = {("d1-1", "2024-01-01"), ("d1-3", "2024-01-03"), ("d1-5", "2024-01-05")}
    of_d2 = {("d2-2", "2024-01-02"), ("d2-4", "2024-01-04")}
    of_d3 = {(f"d3-{k}", f"2024-01-0{k}") for k in range(1, 6)}
    assert slots(scheduling.available_slots(clinic, *week, 2)) == of_d1 | of_d2 | of_d3
    assert slots(scheduling.available_slots(clinic, *week, 4)) == of_d2 | of_d3
    assert slots(scheduling.available_slots(clinic, *week, 10)) == set()


def test_open_slots_leave_out_times_taken_and_keep_one_off_dates(spark, clinic):
    slot = lambda key, **own: {"availability_id": key, "doctor_id": "d1", "location_id": "L1", "day_of_week": 1, "slot_start": 32_400, "slot_end": 43_200,
                               "is_booked": False, "is_blocked": False, **own}
    one_off = slot("once", slot_date=dt.date(2025, 5, 13), day_of_week=2)
    db = clinic.replace(doctor_availability=table(spark, "doctor_availability", [slot("weekly"), one_off, slot("early", slot_start=3_600, slot_end=25_200)]))
    # Visit 1 takes the morning of Monday 12 May; the night slot of that day stays open.
    assert slots(scheduling.available_slots_unbooked(db, "2025-05-12", "2025-05-26", 2)) == {
        ("weekly", "2025-05-19"), ("weekly", "2025-05-26"), ("once", "2025-05-13"), ("early", "2025-05-12"), ("early", "2025-05-19"), ("early", "2025-05-26")}


def test_booked_slots_of_one_date_conflict_when_they_overlap(spark, clinic):
    day = dt.date(2025, 5, 12)
    slot = lambda key, start, end, **own: {"availability_id": key, "doctor_id": "d1", "location_id": "L1", "day_of_week": 1, "slot_start": start, "slot_end": end,
                                           "slot_date": day, "is_booked": True, "is_blocked": False, **own}
    rows = [slot("a", 0, 100), slot("b", 50, 150), slot("c", 150, 200), slot("d", 60, 70, is_booked=False), slot("e", 60, 70, doctor_id="d2"),
            slot("f", 60, 70, slot_date=dt.date(2025, 5, 19))]
    found = scheduling.slot_conflicts(clinic.replace(doctor_availability=table(spark, "doctor_availability", rows))).collect()
    assert [(r.appointment1, r.appointment2) for r in found] == [("a", "b")]
